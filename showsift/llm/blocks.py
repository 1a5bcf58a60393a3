"""Partition a corpus into blocks of a few megabytes and count hashes across all blocks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from showsift.llm.arrays import lookup_indices
from showsift.llm.frames import SLICE_BYTES, select_texts_with_id
from showsift.llm.parcels import MESSAGE_SCHEMA, pack_messages, unpack_messages

ROW_BYTES = 64
COUNTER_BITS = 24

_COUNT_DTYPE = np.dtype([("counter", "u4"), ("count", "u4")])


@dataclass(frozen=True)
class Block:
    """One block of documents, held in memory within a task."""

    number: int
    n_blocks: int
    doc_ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, table: pa.Table, n_blocks: int) -> Block:
        return cls(
            table["block"][0].as_py(),
            n_blocks,
            table["doc_id"].to_numpy(),
            table["text"].combine_chunks(),
        )

    def counters(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a counter index. There is one counter shard per block, so capacity grows with the corpus."""
        return (hashes % np.uint64(self.n_blocks << COUNTER_BITS)).view(np.int64)

    def corpus_counts(self, hashes: np.ndarray, parcels: pa.Table) -> np.ndarray:
        """Look up corpus-wide counts for this block's hashes in the messages from ``BlockPartitioner.count``."""
        totals, shards = unpack_messages(parcels, _COUNT_DTYPE)
        indices = lookup_indices(
            self.counters(hashes), shards << COUNTER_BITS | totals["counter"]
        )
        return np.append(totals["count"], 1)[indices]


class BlockPartitioner:
    """Hash-partitions documents by id, so that duplicates and skewed sources are distributed evenly.

    The texts are shuffled once. All passes within one action reuse that shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = SLICE_BYTES):
        texts = select_texts_with_id(docs)
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        self.n_blocks = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._rows = texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self.n_blocks))
        ).repartition("block")

    def read(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every block."""
        n_blocks = self.n_blocks
        return self._grouped().applyInArrow(
            lambda table: func(Block.of(table, n_blocks)), schema
        )

    def read_with(
        self,
        parcels: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to every block and the messages in ``parcels`` that are addressed to it."""
        n_blocks = self.n_blocks
        cogrouped = self._grouped().cogroup(parcels.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda table, messages: func(Block.of(table, n_blocks), messages), schema
        )

    def count(self, get_hashes: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count 64-bit hashes across all blocks and return the messages for ``Block.corpus_counts``.

        As in a count-min sketch, counts are consistent across blocks and may be overestimated, but never
        underestimated. A block emits each counter once, even for hot keys, and receives only totals above 1.
        """

        def count_block(block: Block) -> pa.Table:
            counters, counts = np.unique(
                block.counters(get_hashes(block)), return_counts=True
            )
            records = np.empty(len(counters), _COUNT_DTYPE)
            records["counter"], records["count"] = (
                counters & (2**COUNTER_BITS - 1),
                counts,
            )
            return pack_messages(records, counters >> COUNTER_BITS, block.number)

        return (
            self.read(count_block, MESSAGE_SCHEMA)
            .groupBy("address")
            .applyInArrow(_aggregate_counts, MESSAGE_SCHEMA)
        )

    def _grouped(self) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when the blocks are on both sides of a cogroup.
        return self._rows.toDF(*self._rows.columns).groupBy("block")


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    records, senders = unpack_messages(parcels, _COUNT_DTYPE)
    group_ids = np.unique(records["counter"], return_inverse=True)[1]
    records["count"] = np.bincount(group_ids, records["count"]).clip(max=2**32 - 1)[
        group_ids
    ]
    is_repeated = records["count"] > 1
    return pack_messages(
        records.compress(is_repeated),
        senders[is_repeated],
        parcels["address"][0].as_py(),
    )
