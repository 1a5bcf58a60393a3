"""Greedy WordPiece token counting in one pass per word (Song et al., 2021), without materializing the tokens.

WordPiece tokenizers match the longest piece that starts a word, then the longest that continues it, and so
on. A naive implementation backtracks repeatedly. Here, each node of the vocabulary trie has a failure link:
the node to resume from when no longer piece can match, and the number of pieces completed at that point.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.llm.arrays import list_sums
from showsift.llm.frames import TextReader, map_texts
from showsift.llm.words import Words

MAX_CACHED_WORDS = 2**18

# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_START, _CONTINUE, _DEAD_END = 0, 1, -1


class PieceCounter:
    """Longest-match automaton that counts the pieces in a word for a given vocabulary."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUE, piece) for piece in continuation_pieces
        }
        self._links, self._popped = [_DEAD_END] * len(self._children), [0] * len(
            self._children
        )
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                self._links[node], self._popped[node] = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._fail(parent, char)
                )
                queue.append(node)

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> PieceCounter:
        """Build a counter from a SentencePiece model. Pieces prefixed with ``▁`` and single characters can start a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        initial_pieces = [
            piece.removeprefix("▁")
            for piece in pieces
            if piece.startswith("▁") or len(piece) == 1
        ]
        return cls(
            initial_pieces, [piece for piece in pieces if not piece.startswith("▁")]
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        children, node, total = self._children, _START, 0
        for char in word:
            child = children[node].get(char)
            if child is None:
                child, n_popped = self._fail(node, char)
                if child == _DEAD_END:
                    return 0
                total += n_popped
            node = child
        while node not in (_CONTINUE, _DEAD_END):
            node, total = self._links[node], total + self._popped[node]
        return total if node == _CONTINUE else 0

    def _fail(self, node: int, char: str) -> tuple[int, int]:
        """Follow failure links until ``char`` can be consumed. Return the next node and the completed piece count."""
        n_popped = 0
        while True:
            node, n_popped = self._links[node], n_popped + self._popped[node]
            if node == _DEAD_END:
                return _DEAD_END, 0
            if char in self._children[node]:
                return self._children[node][char], n_popped

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_tokens`` and ``n_unknown``, in one scan without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be matched counts as one
    unknown token. Null and blank texts count as 0. Rows are counted independently, even with duplicate or null
    ids. Other columns pass through unless they share an output column's name. Empty input returns no rows.
    """

    def make_reader() -> TextReader:
        cached_count = lru_cache(MAX_CACHED_WORDS)(counter.count)

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            words = Words.of(texts)
            distinct_words = words.distinct.to_numpy(zero_copy_only=False)
            piece_counts = np.fromiter(
                map(cached_count, distinct_words), np.int64, len(distinct_words)
            )[words.codes]
            n_unknown = list_sums(piece_counts == 0, words.offsets)
            return [
                np.diff(words.offsets),
                list_sums(piece_counts, words.offsets) + n_unknown,
                n_unknown,
            ]

        return count_batch

    return map_texts(
        docs, make_reader, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )


def aggregate_token_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the output of ``count_tokens`` per group and compute the average number of tokens per word."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_words", "n_tokens", "n_unknown")
    ]
    totals = counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), *sum_exprs
    )
    return totals.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))
