"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Token ids are packed into one little-endian binary value per row, which Spark transfers much faster than an array.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from showsift.errors import SourceError
from showsift.llm.arrays import to_binary
from showsift.llm.frames import TextReader, map_texts
from showsift.llm.words import Words

ID_BYTES = 4
MAX_CACHED_WORDS, MAX_CACHED_CHARS = 400_000, 32

# Larger slices have a lower ratio of distinct words, but need buffers too large to be reused.
SLICE_BYTES = 2**23

# A plain word is Latin-1 letters plus optional trailing punctuation that cannot start a contraction or special token.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(256))
    if letter.isalpha() and letter not in "ªµº"
)
_PUNCTUATION = '!"#$%&()*+,./:;?-'
_PROBE_TEXT = f" The  quick,\tbrown\nFox's ÉTÉ straße?! 1984 (x) 字 {' '.join(_LETTERS)} {'.- '.join(_LETTERS)} "


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SourceError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-text id. It is broadcast, so executors do not need the file."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: Path | str, end_id: int) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def n_ids(self) -> int:
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )


def tokenize(
    df: DataFrame, vocabulary: Vocabulary, id_bytes: int = ID_BYTES
) -> DataFrame:
    """Replace ``text`` with ``ids``: its token ids plus the end-of-text id, as ``id_bytes``-byte unsigned integers.

    Null or empty text yields only the end-of-text id. Rows are encoded independently; other columns pass through.
    """
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        {"vocabulary": asdict(vocabulary)}
    )

    def make_reader() -> TextReader:
        # A Python worker keeps its copy of a broadcast between tasks, so they can reuse the encoder's word caches.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                Vocabulary(**broadcast_state.value["vocabulary"]), id_bytes
            )
        encoder = broadcast_state.value["encoder"]
        return lambda texts: [encoder.encode(texts)]

    return map_texts(df, make_reader, "ids binary", SLICE_BYTES)


class Encoder:
    """A caching encoder that produces the same ids as full-text tokenization, but much faster.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words, so each distinct
    word is encoded once. Plain words are passed directly to the tokenizer's model. Falls back to full-text
    tokenization if this fast path does not match the tokenizer's output on a probe text.
    """

    def __init__(self, vocabulary: Vocabulary, id_bytes: int = ID_BYTES):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_format = {2: "H", 4: "I"}[id_bytes]
        self._end = vocabulary.end_id.to_bytes(id_bytes, "little")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = {
            ord(letter): byte_level.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
        }
        self._stems: dict[str, bytes] = {}
        self._rests: dict[str, bytes] = {}
        self.by_words = self._word_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self.by_words:
            ids = self._word_by_word(texts)
        else:
            ids = pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _word_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        words = Words.of(texts)
        is_plain = pc.match_substring_regex(
            words.distinct, rf"\A[{_LETTERS}]+[{_PUNCTUATION}]*\z"
        )
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words.distinct, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words.distinct, _LETTERS), words.distinct
        )
        encoded_parts = _encode_words_cached(
            stems, self._stems, self._stem
        ), _encode_words_cached(remainders, self._rests, self._whole)
        ids = pc.binary_join_element_wise(*encoded_parts, b"").take(words.codes)
        # The words' ids are already contiguous, so only the offsets at text boundaries are needed.
        _, offsets, data = ids.buffers()
        return to_binary(
            np.frombuffer(data, np.uint8),
            np.frombuffer(offsets, np.int32)[words.offsets],
        )

    def _stem(self, stem: str) -> bytes:
        tokens = self._model.tokenize(
            stem if stem.isascii() else stem.translate(self._spelling)
        )
        return array(self._id_format, [token.id for token in tokens]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array(
            self._id_format, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _encode_words_cached(
    words: pa.Array, cache: dict[str, bytes], encode_fn: Callable[[str], bytes]
) -> pa.BinaryArray:
    """Return each word's token ids, caching new words until the cache is full. Frequent words tend to appear early."""
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    token_ids = list(map(cache.get, distinct_words))
    for i in [i for i, ids in enumerate(token_ids) if ids is None]:
        token_ids[i] = encode_fn(distinct_words[i])
        if len(cache) < MAX_CACHED_WORDS and len(distinct_words[i]) <= MAX_CACHED_CHARS:
            cache[distinct_words[i]] = token_ids[i]
    return pa.array(token_ids, pa.binary()).take(dict_encoded.indices)
