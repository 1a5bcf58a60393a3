"""Partitioning of neighbour join cells into tiles of bounded size, balanced across tasks.

A cell's queries are split into slices and its candidates into shards. Each (slice, shard) pair is a tile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from showsift.operators.cells import GroupLoad
from showsift.sources.records import records_to_df

MAX_TASKS = 100_000


@dataclass(frozen=True)
class Tiling:
    """Partition sizing for the neighbour join. These settings affect speed and memory, never the result."""

    cell_candidates: int = 50_000
    tile_candidates: int = 500_000
    tile_queries: int = 10_000
    max_sample: int = 500_000
    max_titles_aside: int = 16

    def slices_and_shards(self, load: GroupLoad) -> tuple[int, int]:
        """Return the number of query slices and candidate shards for a cell.

        Each shard is replicated once per slice, so slice size grows with shard size to limit replication.
        A slice holds up to twice the rows of a typical cell, or half the rows of a much larger shard.
        """
        num_shards = max(math.ceil(load.candidates / self.tile_candidates), 1)
        shard_size = load.candidates / num_shards
        return (
            math.ceil(
                load.queries
                / max(
                    self.tile_queries,
                    2 * min(shard_size, self.cell_candidates),
                    shard_size / 2,
                )
            ),
            num_shards,
        )


def group_by_tile(
    queries: DataFrame,
    id_cols: Sequence[str],
    candidates: DataFrame,
    loads: Sequence[GroupLoad],
    tiling: Tiling,
) -> tuple[GroupedData, GroupedData]:
    """Group queries and candidates by tile. The grouping key starts with ``group``, ``cell`` and ``shard``.

    Each row gets a ``shards`` column with its cell's shard count. Searching costs far more per byte than
    adaptive query execution assumes, and hash partitioning would colocate some large tiles. Tiles are
    therefore assigned to tasks round-robin, largest first.
    """
    plan, num_tiles = [], 0
    for load in sorted(loads, key=lambda load: -load.queries):
        num_slices, num_shards = tiling.slices_and_shards(load)
        plan.append((load.group, load.cell, num_slices, num_shards, num_tiles))
        num_tiles += num_slices * num_shards
    target_tasks = math.ceil(
        2 * sum(load.queries + load.candidates for load in loads) / tiling.tile_queries
    )
    num_tasks = max(min(num_tiles, target_tasks, MAX_TASKS), 1)
    # Safe to broadcast: one small row per cell, and the cell count was checked when the loads were measured.
    plan_schema = "`group` int, cell int, slices int, shards int, first_tile bigint"
    plan_df = F.broadcast(records_to_df(queries.sparkSession, plan, plan_schema))

    def assign_tiles(
        df: DataFrame, row_hash: Column, hash_dim: str, replicate_dim: str
    ) -> GroupedData:
        tiled = (
            df.join(plan_df, ["group", "cell"])
            .withColumn(hash_dim, F.pmod(row_hash, f"{hash_dim}s").cast("int"))
            .selectExpr(
                "*", f"explode(sequence(0, {replicate_dim}s - 1)) AS {replicate_dim}"
            )
            .selectExpr(
                "*", f"int((first_tile + slice * shards + shard) % {num_tasks}) AS task"
            )
        )
        # Both sides of the cogroup derive from plan_df, so assign new column ids to avoid ambiguous references.
        tiled = tiled.toDF(*tiled.columns)
        return tiled.repartitionById(num_tasks, "task").groupBy(
            "group", "cell", "shard", "slice", "task"
        )

    return assign_tiles(queries, F.xxhash64(*id_cols), "slice", "shard"), assign_tiles(
        candidates, F.hash("show_id"), "shard", "slice"
    )
