"""Substring deduplication: remove passages found in earlier documents, in three passes with one shuffle of the text.

1. Recompression assigns each word window an anchor symbol, and anchors are counted across the corpus.
   A few adjacent windows share each anchor, and a window whose anchor occurs once cannot be a duplicate.
2. The remaining windows are hashed in full and grouped by hash to verify them and find their first document.
3. Each block removes the windows that first occur in another document.

A window's fingerprint consists of two 64-bit hashes. One selects the bucket and the other is compared within
it, so the collision probability per window stays near 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from showsift.llm.arrays import (
    list_sums,
    sizes_to_offsets,
    lookup_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from showsift.llm.blocks import Block, BlockPartitioner
from showsift.llm.frames import SLICE_BYTES
from showsift.llm.parcels import MESSAGE_SCHEMA, pack_messages, unpack_messages
from showsift.llm.recompression import window_anchors
from showsift.llm.words import Words, window_hashes, sliding_windows

# A window's hash and the first document known to contain it. ``outdone`` is set if a later document in the block does too.
_OCCURRENCE_DTYPE = np.dtype([("name", "u8"), ("first_id", "i8"), ("outdone", "?")])

_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>"""


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, block_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove each word inside a window of ``width`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input.
    Returns one row per row of ``docs``: ``doc_id``, ``text`` (the remaining words, joined by single spaces),
    ``n_words``, ``n_removed`` and the ``removed`` spans as zero-based, end-exclusive word positions.

    Null and blank texts have no words. Duplicates within a document, or between rows with the same id, are
    kept. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    partitioner = BlockPartitioner(docs, block_bytes)
    anchor_counts = partitioner.count(partial(_compute_anchors, width=width))
    candidates = partitioner.read_with(
        anchor_counts, partial(_find_candidate_windows, width=width), MESSAGE_SCHEMA
    )
    duplicates = candidates.groupBy("address").applyInArrow(
        _confirm_repeats, MESSAGE_SCHEMA
    )
    return partitioner.read_with(
        duplicates, partial(_remove_repeats, width=width), _RESULT_SCHEMA
    )


def _compute_anchors(block: Block, width: int) -> np.ndarray:
    words = Words.of(block.texts)
    return _find_anchor_runs(
        words.hashes(), *sliding_windows(words.offsets, width), width
    )[0]


def _find_anchor_runs(
    word_hashes: np.ndarray, rows: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and length of each run of consecutive windows in a text that share an anchor."""
    anchors = window_anchors(word_hashes, width)[starts]
    offsets = run_offsets(anchors + rows.view(np.uint64))
    return anchors[offsets[:-1]], np.diff(offsets)


def _find_candidate_windows(
    block: Block, anchor_counts: pa.Table, width: int
) -> pa.Table:
    """Emit one record per distinct window in the block whose anchor occurs more than once in the corpus."""
    words = Words.of(block.texts)
    word_hashes, (rows, starts) = words.hashes(), sliding_windows(words.offsets, width)
    anchors, run_lengths = _find_anchor_runs(word_hashes, rows, starts, width)
    is_candidate = np.repeat(
        block.corpus_counts(anchors, anchor_counts) > 1, run_lengths
    )
    doc_ids = block.doc_ids[rows[is_candidate]]
    starts = starts[is_candidate]
    hashes = window_hashes(word_hashes, starts, width)
    order = np.argsort(hashes)
    group_starts = run_offsets(hashes[order])[:-1]
    occurrences = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
    occurrences["name"], occurrences["first_id"] = hashes[
        order[group_starts]
    ], np.minimum.reduceat(doc_ids[order], group_starts)
    occurrences["outdone"] = (
        np.maximum.reduceat(doc_ids[order], group_starts) > occurrences["first_id"]
    )
    buckets = window_hashes(
        word_hashes, starts[order[group_starts]], width, seed=1
    ) % np.uint64(block.n_blocks)
    return pack_messages(occurrences, buckets, block.number)


def _confirm_repeats(parcels: pa.Table) -> pa.Table:
    """Send each window's smallest document id back to the blocks that contain it in a later document."""
    occurrences, senders = unpack_messages(parcels, _OCCURRENCE_DTYPE)
    distinct_hashes, group_ids = np.unique(occurrences["name"], return_inverse=True)
    first_ids = np.full(len(distinct_hashes), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, group_ids, occurrences["first_id"].copy())
    occurrences["outdone"] |= occurrences["first_id"] > first_ids[group_ids]
    occurrences["first_id"] = first_ids[group_ids]
    return pack_messages(
        occurrences.compress(occurrences["outdone"]), senders[occurrences["outdone"]]
    )


def _remove_repeats(block: Block, parcels: pa.Table, width: int) -> pa.Table:
    words = Words.of(block.texts)
    duplicates = unpack_messages(parcels, _OCCURRENCE_DTYPE)[0]
    rows, starts = sliding_windows(words.offsets, width)
    match_indices = lookup_indices(
        window_hashes(words.hashes(), starts, width), duplicates["name"]
    )
    is_duplicate = (
        block.doc_ids[rows]
        > np.append(duplicates["first_id"], np.iinfo(np.int64).max)[match_indices]
    )
    rows, starts, ends = _merge_spans(rows[is_duplicate], starts[is_duplicate], width)

    keep_mask = np.ones(len(words.codes), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    n_words = np.diff(words.offsets)
    n_kept = list_sums(keep_mask, words.offsets)
    kept_words = to_lists(
        words.distinct.take(words.codes[keep_mask]), sizes_to_offsets(n_kept)
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], ends - words.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": pc.binary_join(kept_words, pa.scalar(" ", block.texts.type)),
            "n_words": n_words,
            "n_removed": n_words - n_kept,
            "removed": to_lists(
                spans, np.searchsorted(rows, np.arange(len(n_words) + 1))
            ),
        }
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within a text, and return each span's row index, start and end."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(rows) > 0)
    return (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + width,
    )
