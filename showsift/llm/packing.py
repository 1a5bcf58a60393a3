"""Sequence packing for training examples, subject to token, segment and loss-token limits.

Each example is a demand vector: its token count, one segment, and its loss-token count. Sequences are
filled one at a time using the dot-product heuristic for vector bin packing (Panigrahy et al., 2011): among
the examples that still fit, select the one whose demand vector best aligns with the remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showsift.llm.frames import rename_columns_by_position
from showsift.llm.tokenizing import ID_BYTES
from showsift.sources.scratch import materialize


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1, got {self}")


def split_examples(
    examples: DataFrame, limits: SequenceLimits, prompt_tokens: Column | None = None
) -> DataFrame:
    """Split tokenized examples into chunks that each fit an empty sequence. Examples that fit are not split.

    The first ``prompt_tokens`` ids are masked from the loss; if omitted or null, none are. Each chunk keeps
    its example's columns, has its own ``ids``, and adds ``example_tokens``, ``start``, ``length`` and
    ``loss_tokens``, overwriting existing columns with those names. Examples without ids produce no chunks.
    """
    total_tokens = F.coalesce(F.octet_length("ids"), F.lit(0)).cast("bigint") / ID_BYTES
    prompt_length = F.greatest(
        F.lit(0), F.lit(None) if prompt_tokens is None else prompt_tokens
    )
    size_cols = {
        "example_tokens": total_tokens.cast("bigint"),
        "loss_tokens": F.greatest(total_tokens - prompt_length, F.lit(0)).cast(
            "bigint"
        ),
    }
    chunk_size = f"if(loss_tokens <= {limits.loss_tokens}, {limits.tokens}, {min(limits.tokens, limits.loss_tokens)})"
    non_empty = examples.withColumns(size_cols).filter("example_tokens > 0")
    chunks = non_empty.withColumn(
        "start", F.expr(f"explode(sequence(0, example_tokens - 1, {chunk_size}))")
    )
    chunks = chunks.withColumn(
        "length", F.expr(f"least({chunk_size}, example_tokens - start)")
    )
    return chunks.withColumns(
        {
            "ids": F.expr(
                f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
            ),
            "loss_tokens": F.expr(
                "greatest(0, least(length, start + length - example_tokens + loss_tokens))"
            ),
        }
    )


def pack(
    chunks: DataFrame,
    limits: SequenceLimits,
    keys: Sequence[str] = ("doc_id",),
    shard_pieces: int = 2048,
) -> DataFrame:
    """Assign each chunk from ``split_examples`` a ``sequence_id`` and an ``offset`` in it, contiguous from 0.

    Chunks are hash-partitioned on ``keys`` and ``start`` into shards of about ``shard_pieces`` rows, which are
    packed in parallel. The result is independent of the input partitioning; ties go to the smallest keys.
    Every row is packed, even if its keys are null or duplicated, and all other columns pass through.
    Empty input returns an empty DataFrame.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    n_shards = max(math.ceil(chunks.count() / shard_pieces), 1)
    sort_keys = [
        (name, "ascending") for name in (*keys, "start", "length", "loss_tokens")
    ]

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        # A shard is only packed in multiple batches when duplicate keys cause heavy skew.
        for batch in _coalesce_batches(batches, 4 * shard_pieces):
            batch = batch.sort_by(sort_keys)
            local_ids, offsets = assign_sequences(
                batch["length"].to_numpy(), batch["loss_tokens"].to_numpy(), limits
            )
            sequence_ids = (
                batch["sequence_id"].to_numpy() + (n_sequences + local_ids) * n_shards
            )
            n_sequences += local_ids.max(initial=-1) + 1
            yield pa.record_batch(
                [*batch.columns[:-1], sequence_ids, offsets],
                [*batch.column_names, "offset"],
            )

    # The shard id is also the id of the shard's first sequence.
    shard_id = F.pmod(F.xxhash64(*keys, "start"), F.lit(n_shards))
    sharded = rename_columns_by_position(chunks, *dict(sort_keys)).withColumn(
        "sequence_id", shard_id
    )
    packed = sharded.groupBy("sequence_id").applyInArrow(
        pack_shard, StructType([*sharded.schema]).add("offset", "long")
    )
    return packed.toDF(*chunks.columns, "sequence_id", "offset")


def assign_sequences(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the chunks and return each one's zero-based sequence id and token offset."""
    capacity = np.array(astuple(limits))
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
    if (demands.T > capacity).any():
        raise ValueError(
            f"a piece exceeds {limits}; cut the examples with the same limits"
        )
    # Normalize demands and remaining capacity by the limits, and weight each dimension by its total demand.
    normalized = demands.T / capacity
    weighted = normalized * normalized.sum(axis=0) / capacity
    sequence_ids = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    sequence_id = 0
    while len(candidates := np.flatnonzero(sequence_ids < 0)):
        remaining = capacity.copy()
        while len(candidates) and remaining[1]:
            best = candidates[(weighted.take(candidates, axis=0) @ remaining).argmax()]
            sequence_ids[best], offsets[best] = (
                sequence_id,
                limits.tokens - remaining[0],
            )
            remaining -= demands[:, best]
            candidates = candidates[
                (lengths[candidates] <= remaining[0])
                & (loss_tokens[candidates] <= remaining[2])
                & (candidates != best)
            ]
        sequence_id += 1
    return sequence_ids, offsets


def build_sequences(
    packed: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from ``pack`` into one row per ``sequence_id``.

    ``ids`` is padded to the token limit. ``segments`` lists each chunk's ``offset``, ``length`` and
    ``loss_tokens`` (counted from the chunk's end), from which attention and loss masks can be derived.
    """
    chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded_ids = F.rpad(
        concatenated_ids,
        limits.tokens * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    segments = F.transform("pieces", lambda chunk: chunk.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), segments.alias("segments")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
