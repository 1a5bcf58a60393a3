"""Recompression (Jeż, 2015): a parse that maps equal passages to equal symbols, except near their boundaries.

Phases alternate between compressing each maximal run of one symbol and compressing pairs of a "left" and a
"right" symbol. A symbol's id is a hash of the symbols it replaces, and one bit of the id determines its side.
All tasks therefore assign the same ids without sharing a dictionary.

Each symbol also records its context: the span of words examined to create it. Any other occurrence of
those words produces the same symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from showsift.llm.arrays import run_offsets
from showsift.llm.words import splitmix64

# A context covering this fraction of a window is selective enough to anchor it, yet short enough for adjacent windows to share.
ANCHOR_SHARE = 0.4


class Symbols(NamedTuple):
    """A parsed text. Symbol ``i`` has id ``names[i]``, words ``bounds[i]:bounds[i + 1]`` and context ``low[i]:high[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor for the ``width``-word window at each position: a hash of one interior symbol and its context.

    Only symbols whose context lies inside the window are candidates, so equal windows get equal anchors.
    High-level symbols with long contexts take priority, and ties go to the minimum hash, so adjacent windows
    usually share an anchor. A window with no candidate symbol falls back to a single word.
    """
    words = np.pad(word_hashes, 1)
    prefix_sums = np.cumsum(np.pad(words, (1, 0)))
    target_size = min(int(np.ceil(ANCHOR_SHARE * width)), 255)

    def compute_ranks(symbol_ids: np.ndarray, low: np.ndarray, size: int) -> np.ndarray:
        return (
            symbol_ids + prefix_sums[low + size] - prefix_sums[low]
        ) >> 8 | np.uint64(max(target_size - size, 0) << 56)

    symbol_ids, low, high = map(
        np.concatenate, zip(*_iter_new_symbols(words, phases=width.bit_length()))
    )
    context_sizes = high - low
    min_ranks = compute_ranks(words, np.arange(len(words)), 1)
    # Each iteration propagates the current minimum ranks to the windows that start one word earlier.
    for size in range(2, width + 1):
        min_ranks[:-1] = np.minimum(min_ranks[:-1], min_ranks[1:])
        candidates = np.flatnonzero(context_sizes == size)
        np.minimum.at(
            min_ranks,
            low[candidates],
            compute_ranks(symbol_ids[candidates], low[candidates], size),
        )
    return splitmix64(min_ranks[1:-1])


def _iter_new_symbols(
    words: np.ndarray, phases: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids and context bounds of the symbols created by each compression step."""
    bounds = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(words, bounds, bounds[:-1], bounds[1:])
    for phase in range(phases):
        symbols, new_indices = _compress_runs(symbols, words)
        yield symbols.names[new_indices], symbols.low[new_indices], symbols.high[
            new_indices
        ]
        symbols, new_indices = _compress_pairs(symbols, phase)
        yield symbols.names[new_indices], symbols.low[new_indices], symbols.high[
            new_indices
        ]


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    offsets = run_offsets(symbols.names)
    first = offsets[:-1]
    last = offsets[1:] - 1
    bounds = symbols.bounds[offsets]
    new_indices = np.flatnonzero(last > first)
    symbol_ids = symbols.names[first]
    symbol_ids[new_indices] = splitmix64(
        symbol_ids[new_indices] + (last - first)[new_indices].astype(np.uint64)
    )
    # The context must show where a run ends. The adjacent word usually suffices; otherwise include the neighbour's context.
    low = np.minimum(symbols.low[first], bounds[:-1] - 1).clip(min=0)
    high = np.maximum(symbols.high[last], bounds[1:] + 1).clip(max=len(words))
    first_words = words[bounds[:-1]]
    last_words = words[bounds[1:] - 1]
    same_start_as_next = np.flatnonzero(first_words[:-1] == first_words[1:])
    same_end_as_previous = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    high[same_start_as_next] = symbols.high[last[same_start_as_next] + 1]
    low[same_end_as_previous] = symbols.low[first[same_end_as_previous] - 1]
    return Symbols(symbol_ids, bounds, low, high), new_indices


def _compress_pairs(symbols: Symbols, phase: int) -> tuple[Symbols, np.ndarray]:
    is_left = symbols.names & np.uint64(1 << phase) == 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    offsets = np.flatnonzero(is_boundary)
    first, last = offsets[:-1], offsets[1:] - 1
    new_indices = np.flatnonzero(last > first)
    symbol_ids = symbols.names[first]
    symbol_ids[new_indices] = splitmix64(
        splitmix64(symbol_ids[new_indices]) ^ symbols.names[last[new_indices]]
    )
    # An unpaired symbol depends on the neighbour it could have paired with, so include that neighbour's context.
    low = symbols.low.take(first - ~is_left[first], mode="clip")
    high = symbols.high.take(last + is_left[last], mode="clip")
    return Symbols(symbol_ids, symbols.bounds[offsets], low, high), new_indices
