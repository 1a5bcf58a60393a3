"""Split batches of text into words and compute 64-bit hashes of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showsift.llm.arrays import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded so each ``distinct`` word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace: the space character and code points 9 to 13."""
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten()
        dict_encoded = pieces.dictionary_encode()
        # Leading or trailing whitespace produces an empty string.
        is_word = pc.binary_length(pieces).to_numpy() > 0
        offsets = sizes_to_offsets(split.value_lengths().to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(
            dict_encoded.dictionary, dict_encoded.indices.to_numpy()[is_word], offsets
        )

    def hashes(self) -> np.ndarray:
        distinct_words = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of every window of ``width`` words within a single text."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
        offsets[:-1], window_counts
    )


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of ``width`` words at each start position. Different seeds give unrelated hashes."""
    multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", seed) | 1)
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= multiplier
        hashes ^= word_hashes[offset : offset + n_windows]
    return splitmix64(hashes[starts])
