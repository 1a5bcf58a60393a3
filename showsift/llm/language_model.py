"""Naive Bayes model for language identification, based on the byte trigrams of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.errors import SourceError
from showsift.llm.arrays import slice_by_bytes, from_binary, list_sums

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16

# Bytes of text scored at a time. Each byte expands to several numbers in memory.
SLICE_BYTES = 2**20

# Weight of the uniform noise component in the trigram distributions of known and unknown languages.
KNOWN_NOISE, UNKNOWN_NOISE = 0.01, 0.7

# Weight of the distribution pooled over all known languages, which accounts for quotations and loanwords.
# Without it, a text split evenly between two known languages would be classified as unknown.
SMOOTHING_WEIGHT = 0.2

# Byte lookup table that keeps ASCII letters and non-ASCII bytes, and maps all other ASCII bytes to 0.
_LETTERS = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of each trigram bucket per language. The last language is ``UNDETERMINED``.

    Its distribution is mostly uniform noise, so it scores highest on text unlike the training data.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log likelihoods and its number of letter bytes."""
        buckets, offsets = trigram_buckets(texts)
        sums = [
            list_sums(log_probs.take(buckets), offsets, np.float64)
            for log_probs in self.log_probabilities
        ]
        # Each byte appears in three trigrams, so divide by 3 to count its evidence only once.
        return np.column_stack(sums) / 3, np.diff(offsets)


def fit_language_model(
    labelled: DataFrame, examples_per_language: int = 2_000
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using a hash-based sample of about ``examples_per_language`` rows per language.

    Rows missing either value are ignored. If no rows remain, the model contains only ``UNDETERMINED``.
    """
    labelled = labelled.filter(
        F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED)
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise SourceError(f"lang holds more than {MAX_LANGUAGES} languages")
    trigram_counts = _count_trigrams(
        _sample_per_language(labelled, doc_counts, examples_per_language),
        len(doc_counts),
    )
    frequencies = trigram_counts / np.maximum(
        trigram_counts.sum(axis=1, keepdims=True), 1
    )
    pooled = frequencies.sum(axis=0) / max(len(doc_counts), 1)
    smoothed = np.vstack(
        [(1 - SMOOTHING_WEIGHT) * frequencies + SMOOTHING_WEIGHT * pooled, pooled]
    )
    noise = np.array([KNOWN_NOISE] * len(doc_counts) + [UNKNOWN_NOISE])[:, None]
    probabilities = (1 - noise) * smoothed + noise / 2**BUCKET_BITS
    return LanguageModel(
        (*doc_counts, UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram around each letter byte of the lowercased texts. Return the buckets and per-text offsets."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    content, offsets = from_binary(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty), np.uint8
    )
    letters = _LETTERS[content]
    positions = np.flatnonzero(letters[1:-1] > 0)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]).take(positions)
    # Fibonacci hashing: multiplying by 2**32 / golden ratio spreads the trigrams evenly over the top bits.
    buckets = trigrams * np.uint32(2654435769) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(positions, offsets - 1)


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], examples_per_language: int
) -> DataFrame:
    lang_index = (
        F.array_position(
            F.lit(list(doc_counts)).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    doc_count = F.get(
        F.lit(list(doc_counts.values())).cast("array<bigint>"), lang_index
    )
    sampled = labelled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), doc_count) < examples_per_language
    )
    return sampled.select(
        lang_index.alias("lang"), F.make_valid_utf8("text").alias("text")
    )


def _count_trigrams(examples: DataFrame, n_languages: int) -> np.ndarray:
    n_cells = n_languages << BUCKET_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch, "text", SLICE_BYTES):
                buckets, offsets = trigram_buckets(chunk["text"])
                np.add.at(
                    counts,
                    np.repeat(chunk["lang"].to_numpy(), np.diff(offsets)) << BUCKET_BITS
                    | buckets,
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        examples.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    cells, counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(cells, counts, n_cells).reshape(n_languages, 2**BUCKET_BITS)
