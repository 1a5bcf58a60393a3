"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Each input partition is a leaf that sorts its digests into runs. At every level, ``fan_in`` adjacent subtrees
exchange and merge their runs, keeping one entry per text. The merged subtree range-partitions the digests
across as many nodes as it has leaves, so nodes don't grow towards the root and none processes the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.llm.arrays import from_binary, run_offsets, to_lists
from showsift.llm.frames import select_texts_with_id, keep_representatives
from showsift.sources.scratch import materialize

# A key is a SHA-256 digest plus two collision checks: the text's length and a second, independent hash.
DIGEST_BYTES = 32
KEY_BYTES = DIGEST_BYTES + 4 + 8

_RUN_SCHEMA = """subtree bigint, share bigint,
    run array<struct<key: binary, keep_id: bigint, group_size: bigint, leaves: array<int>>>"""


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, node_entries: int = 500_000
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. ``node_entries`` is the approximate
    maximum number of entries merged by one tree node.

    Null text is treated as empty. Duplicate rows each count towards ``group_size`` and get the same result.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    # The pattern skips single spaces, which make up most whitespace and are already normalised.
    texts = select_texts_with_id(docs).withColumn(
        "text", F.regexp_replace("text", r"[\t-\r]\s*| \s+", " ")
    )
    keyed = materialize(
        texts.select(
            "doc_id", _dedup_key().alias("key"), F.spark_partition_id().alias("leaf")
        )
    )
    groups = _merge_tree(keyed, fan_in, node_entries).filter("group_size > 1")
    # Replicate each group's result per leaf so that a large duplicate group doesn't skew the join onto one task.
    groups_by_leaf = groups.withColumn("leaf", F.explode("leaves")).drop("leaves")
    keep_id = F.coalesce("keep_id", "doc_id")
    return keyed.join(groups_by_leaf, ["key", "leaf"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex(F.substring("key", 1, DIGEST_BYTES))).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per ``find_exact_duplicates`` group. Rows with a null id are retained."""
    return keep_representatives(docs, find_exact_duplicates(docs), "keep_id")


def _dedup_key() -> Column:
    collision_checks = [
        F.lpad(F.hex(F.octet_length("text")), 8, "0"),
        F.lpad(F.hex(F.xxhash64("text")), 16, "0"),
    ]
    return F.unhex(F.concat(F.sha2("text", 256), *collision_checks))


def _merge_tree(keyed: DataFrame, fan_in: int, node_entries: int) -> DataFrame:
    """Return one row per distinct key, with its smallest id, its row count and the leaves that contain it."""
    max_leaf_id, max_leaf_rows = (
        keyed.groupBy("leaf").count().agg(F.max("leaf"), F.max("count")).first()
    )
    n_leaves = (max_leaf_id or 0) + 1
    nodes_per_leaf = math.ceil((max_leaf_rows or 1) / node_entries)

    def count_ranges(level: int) -> int:
        return min(fan_in**level, n_leaves) * nodes_per_leaf

    def sort_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leaves = to_lists(batch["leaf"], np.arange(batch.num_rows + 1))
            fields = [
                batch["key"],
                batch["doc_id"],
                np.ones(batch.num_rows, np.int64),
                leaves,
            ]
            entries = pa.StructArray.from_arrays(
                fields, ["key", "keep_id", "group_size", "leaves"]
            )
            yield from _partition_run(
                _merge_sorted_runs(entries),
                batch["leaf"][0].as_py() // fan_in,
                count_ranges(1),
            ).to_batches()

    def merge_level(runs: DataFrame, level: int) -> DataFrame:
        def merge_node(node: pa.Table) -> pa.Table:
            run = _merge_sorted_runs(node["run"].combine_chunks().flatten())
            return _partition_run(
                run, node["subtree"][0].as_py() // fan_in, count_ranges(level + 1)
            )

        merged = runs.groupBy("subtree", "share").applyInArrow(merge_node, _RUN_SCHEMA)
        return merged if fan_in**level >= n_leaves else merge_level(merged, level + 1)

    return merge_level(keyed.mapInArrow(sort_leaf, _RUN_SCHEMA), 1).select(
        F.inline("run")
    )


def _merge_sorted_runs(entries: pa.StructArray) -> pa.StructArray:
    """Merge concatenated sorted runs, combining entries only if their digest, length and second hash all match."""
    keys = from_binary(entries.field("key"), f"S{KEY_BYTES}")[0]
    # The stable sort is a natural merge sort: it detects the runs and merges them without re-sorting.
    order = np.argsort(keys, kind="stable")
    entries = entries.take(order)
    offsets = run_offsets(keys[order])
    group_starts = offsets[:-1]
    leaves = entries.field("leaves")
    fields = {
        "key": entries.field("key").take(group_starts),
        "keep_id": np.minimum.reduceat(
            entries.field("keep_id").to_numpy(), group_starts
        ),
        "group_size": np.add.reduceat(
            entries.field("group_size").to_numpy(), group_starts
        ),
        "leaves": _distinct_leaves(
            leaves.flatten().to_numpy(), leaves.offsets.to_numpy()[offsets]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _distinct_leaves(leaves: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    pairs = np.unique(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32 | leaves
    )
    return to_lists(pairs.astype(np.int32), run_offsets(pairs >> 32))


def _partition_run(run: pa.StructArray, subtree: int, n_ranges: int) -> pa.Table:
    """Range-partition a sorted run by digest across the nodes of its parent subtree."""
    leading_bits = from_binary(run.field("key"), ">u4")[0][:: KEY_BYTES // 4]
    range_ids = leading_bits.astype(np.int64) * n_ranges >> 32
    offsets = run_offsets(range_ids)
    subtrees = np.full(len(offsets) - 1, subtree)
    return pa.table(
        {
            "subtree": subtrees,
            "share": range_ids[offsets[:-1]],
            "run": to_lists(run, offsets),
        }
    )
