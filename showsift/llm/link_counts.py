"""Exact link counts for a Jaccard join, computed without materializing the pairs.

Similar sets always share a bucket, and each bucket is split into chunks. Each pair of chunks forms a tile, which
returns a count per set. Two sets that share several buckets are counted only in the one with the smallest pivot.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.llm.arrays import from_binary, sizes_to_offsets, concat_ranges
from showsift.llm.prefix_filter import is_similar

# Maps a row index to the size of that row's intersection with every row in the tile.
OverlapCounter = Callable[[int], np.ndarray]


def count_links_per_set(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per ``set_digest`` with ``n_links``, the number of other rows with an identical or similar set.

    ``sets`` has one profile per distinct set and its number of ``copies``. ``members`` maps each set's
    ``doc_id`` to its buckets, giving the ``pivot``, assigned ``chunk`` and ``n_chunks`` of each.
    """
    pivots = members.selectExpr(
        "pivot", "pivot AS doc_id", "0L AS chunk", "n_chunks"
    ).distinct()
    assignments = members.select(pivots.columns).union(pivots)
    # A set belongs to at most a few buckets per prefix shingle, so the collected list is bounded by the set size.
    buckets = assignments.groupBy("doc_id").agg(
        F.collect_list(F.struct("pivot", "chunk", "n_chunks")).alias("seats")
    )
    set_columns = ["set_digest", "copies", "n_shingles", "shared"]
    bucketed_sets = sets.join(buckets, "doc_id").selectExpr(
        *set_columns, "seats.pivot AS pivots", "inline(seats)"
    )
    tiles = bucketed_sets.selectExpr(
        *set_columns,
        "pivot",
        "chunk",
        "filter(pivots, other -> other < pivot) AS earlier",
        "inline(transform(sequence(0, n_chunks - 1), to -> (least(chunk, to), greatest(chunk, to)))) AS (low, high)",
    )
    similar_counts = tiles.groupBy("pivot", "low", "high").applyInArrow(
        lambda tile: _count_tile_links(tile, threshold),
        "set_digest binary, n_links bigint",
    )
    identical_counts = sets.selectExpr("set_digest", "copies - 1")
    return (
        similar_counts.union(identical_counts)
        .groupBy("set_digest")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _count_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Count the links between a tile's two chunks, or within the chunk of a single-chunk tile."""
    tile = tile.sort_by("chunk")
    chunks, copies, sizes = (
        tile[name].to_numpy() for name in ("chunk", "copies", "n_shingles")
    )
    count_overlaps = _build_overlap_counter(
        *from_binary(tile["shared"].combine_chunks(), np.int64)
    )
    earlier_pivots = tile["earlier"].combine_chunks()
    count_shared_pivots = _build_inverted_index(
        earlier_pivots.value_parent_indices().to_numpy(),
        earlier_pivots.flatten().to_numpy(),
        len(tile),
    )

    n_links = np.zeros(len(tile), np.int64)
    is_candidate = chunks == tile["high"].to_numpy()
    for row in np.flatnonzero(chunks == tile["low"].to_numpy()):
        is_candidate[row] = False
        is_linked = is_candidate & (count_shared_pivots(row) == 0)
        if is_linked.any():
            is_linked &= is_similar(count_overlaps(row), sizes, sizes[row], threshold)
            n_links[is_linked] += copies[row]
            n_links[row] += copies[is_linked].sum()
    return pa.table({"set_digest": tile["set_digest"], "n_links": n_links}).filter(
        n_links > 0
    )


def _build_overlap_counter(hashes: np.ndarray, offsets: np.ndarray) -> OverlapCounter:
    """Index each set's symmetric difference from the core (majority shingles), which is small for near duplicates."""
    n_sets = len(offsets) - 1
    rows = np.repeat(np.arange(n_sets), np.diff(offsets))
    _, shingles, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    is_core = 2 * doc_freqs > n_sets
    core = np.flatnonzero(is_core)
    in_core = is_core[shingles]
    is_missing = np.ones((n_sets, len(core)), bool)
    is_missing[rows[in_core], np.searchsorted(core, shingles[in_core])] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    differences = np.append(rows[~in_core], missing_rows), np.append(
        shingles[~in_core], core[missing_cols]
    )
    count_shared_differences = _build_inverted_index(*differences, n_sets)
    n_missing = is_missing.sum(axis=1)
    return (
        lambda row: len(core)
        - n_missing
        - n_missing[row]
        + count_shared_differences(row)
    )


def _build_inverted_index(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> OverlapCounter:
    _, codes, posting_sizes = np.unique(values, return_inverse=True, return_counts=True)
    postings = rows[np.argsort(codes)]
    posting_offsets = sizes_to_offsets(posting_sizes)
    codes_by_row = codes[np.argsort(rows)]
    row_offsets = sizes_to_offsets(np.bincount(rows, minlength=n_rows))

    def count_overlaps(row: int) -> np.ndarray:
        row_codes = codes_by_row[row_offsets[row] : row_offsets[row + 1]]
        return np.bincount(
            postings[
                concat_ranges(posting_offsets[row_codes], posting_sizes[row_codes])
            ],
            minlength=n_rows,
        )

    return count_overlaps
