"""An exact nearest-neighbour join by cosine similarity that avoids comparing all pairs.

1. Candidates with identical vectors are pruned to the top n that could be returned.
2. A k-d tree, built on a bounded sample, partitions each large group into cells.
3. Each query searches its own cell. Its nth neighbour there bounds the search radius.
4. A query probes other cells only if their bounding boxes intersect that radius.

The sample only determines the splits; bounding boxes are computed on all candidates, so no neighbour is missed.
Large cells are split further into tiles, which bounds the number of rows a task holds in memory.

Near-duplicates of one title could fill many cells, leaving a query with too few distinct titles to
establish a bound. These dominant titles are searched separately afterwards for their best match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showsift.concurrency import run_concurrently
from showsift.functions.lists import first_distinct_titles
from showsift.operators import cells
from showsift.operators.cell_search import Ranking, search_tile
from showsift.operators.ranking import top_titles
from showsift.operators.space import VectorSpace
from showsift.operators.tiles import Tiling, group_by_tile
from showsift.sources.scratch import materialize

_SEARCH_RESULT_SCHEMA = """neighbours array<struct<show_id: bigint, name: string, similarity: double>>,
    floor double, further array<int>, settled boolean"""


@dataclass(frozen=True)
class NeighbourJoin:
    """Finds the most similar titles for each query among the candidates in its group."""

    space: VectorSpace
    ranking: Ranking
    tiling: Tiling = Tiling()

    def run(
        self, queries: DataFrame, id_cols: Sequence[str], candidates: DataFrame
    ) -> DataFrame:
        """Return one row per query: its ``id_cols``, which must be a unique key, and its ``neighbours``, best first.

        Both inputs need the vector space columns and a ``group``, a small integer such as a cluster
        id. Candidates also need ``show_id`` and ``name``; each neighbour has those plus ``similarity``.
        """
        vector_cols = [*self.space.columns, "group"]
        candidates = top_titles(
            candidates.select(*vector_cols, "show_id", "name"),
            vector_cols,
            ["show_id"],
            self.ranking.n,
        )
        queries = queries.select(
            *self._carried(id_cols), F.lit(-math.inf).alias("floor")
        )
        jobs = [
            partial(materialize, df.withColumn("cell", F.lit(0)))
            for df in (queries, candidates.drop("rank"))
        ]
        queries, candidates = run_concurrently(queries.sparkSession, jobs)
        return self._join(queries, id_cols, candidates)

    def _carried(self, id_cols: Sequence[str]) -> list[str]:
        """Return the query columns that are preserved across search passes."""
        return list(dict.fromkeys([*id_cols, *self.space.columns, "group"]))

    def _join(
        self, queries: DataFrame, id_cols: Sequence[str], candidates: DataFrame
    ) -> DataFrame:
        """Join inputs that start in ``cell`` 0. Neighbours below a query's similarity ``floor`` may be omitted."""
        loads = cells.measure_loads(queries, candidates)
        cell_size = min(self.tiling.cell_candidates, self.tiling.tile_candidates)
        large_groups = {
            load.group: load.candidates for load in loads if load.candidates > cell_size
        }
        if not large_groups:
            return self._search(queries, id_cols, candidates, loads).select(
                *id_cols, "neighbours"
            )
        sample = cells.draw_sample(
            candidates, self.space, large_groups, cell_size, self.tiling.max_sample
        )
        forest = cells.build_forest(sample)
        if dominant_titles := cells.find_dominant_titles(
            forest, sample, self.tiling.max_titles_aside
        ):
            return self._join_apart(queries, id_cols, candidates, dominant_titles)
        return self._join_by_cells(queries, id_cols, candidates, forest)

    def _join_by_cells(
        self,
        queries: DataFrame,
        id_cols: Sequence[str],
        candidates: DataFrame,
        forest: cells.Forest,
    ) -> DataFrame:
        """Search each query's own cell, then probe the other cells that its similarity bound cannot prune."""
        cell_id = cells.assign_cell(self.space, forest)
        queries, candidates = (
            materialize(df.withColumn("cell", cell_id)) for df in (queries, candidates)
        )
        forest = cells.fit_boxes(forest, self.space, candidates)
        loads = cells.measure_loads(queries, candidates)
        first_pass = materialize(
            self._search(queries, id_cols, candidates, loads, forest)
        )
        probes = first_pass.withColumn("cell", F.explode("further")).select(
            *queries.columns
        )
        second_pass = self._search(
            probes, id_cols, candidates, cells.measure_loads(probes, candidates)
        )
        partial_results = first_pass.filter("NOT settled").unionByName(
            second_pass.filter("size(neighbours) > 0")
        )
        return (
            first_pass.filter("settled")
            .select(*id_cols, "neighbours")
            .union(self._merge(partial_results, id_cols))
        )

    def _join_apart(
        self,
        queries: DataFrame,
        id_cols: Sequence[str],
        candidates: DataFrame,
        dominant_titles: list[str],
    ) -> DataFrame:
        """Search the other titles first, then each dominant title as its own group, bounded by those results."""
        base_join = replace(self, tiling=replace(self.tiling, max_titles_aside=0))
        indexed = candidates.withColumn(
            "aside", F.array_position(F.lit(dominant_titles), F.col("name"))
        )
        base_results = materialize(
            base_join._join(
                queries, self._carried(id_cols), indexed.filter("aside = 0")
            )
        )

        title_group = F.expr(f"int(`group` * {len(dominant_titles)} + aside)")
        min_similarity = F.expr(
            f"coalesce(try_element_at(neighbours, {self.ranking.n}).similarity, double('-inf'))"
        )
        probes = base_results.withColumn(
            "aside", F.expr(f"explode(sequence(1, {len(dominant_titles)}))")
        )
        dominant_results = replace(base_join, ranking=replace(self.ranking, n=1))._join(
            probes.withColumns(
                {"group": title_group, "floor": min_similarity, "cell": F.lit(0)}
            ).select(*queries.columns),
            id_cols,
            indexed.filter("aside > 0").withColumn("group", title_group),
        )
        return self._merge(
            base_results.select(*dominant_results.columns).union(dominant_results),
            id_cols,
        )

    def _search(
        self,
        probes: DataFrame,
        id_cols: Sequence[str],
        candidates: DataFrame,
        loads: Sequence[cells.GroupLoad],
        forest: cells.Forest | None = None,
    ) -> DataFrame:
        """Search each probe's cell. Given a ``forest``, also list the cells left to probe in ``further``."""
        space = self.space
        ranking = self.ranking
        trees = forest or {}
        query_schema = probes.select(*self._carried(id_cols)).schema

        def search_cogroup(
            tile_key: tuple[pa.Scalar, ...],
            tile_queries: pa.Table,
            tile_candidates: pa.Table,
        ) -> pa.Table:
            group, cell, shard, *_ = (scalar.as_py() for scalar in tile_key)
            # Every shard of a cell receives the same queries, so only the first emits follow-up probes.
            tree = trees.get(group) if shard == 0 else None
            results = search_tile(
                tile_queries, tile_candidates, space, ranking, tree, cell
            )
            is_final = (tile_queries["shards"].to_numpy() == 1) & (
                np.diff(results["further"].offsets) == 0
            )
            return pa.table(
                {name: tile_queries[name] for name in query_schema.names}
                | results
                | {"settled": is_final}
            )

        grouped_queries, grouped_candidates = group_by_tile(
            probes, id_cols, candidates, loads, self.tiling
        )
        schema = StructType([*query_schema, *StructType.fromDDL(_SEARCH_RESULT_SCHEMA)])
        return grouped_queries.cogroup(grouped_candidates).applyInArrow(
            search_cogroup, schema
        )

    def _merge(self, partial_results: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Merge each query's per-tile neighbour lists into its top n distinct titles."""
        collected = partial_results.groupBy(*id_cols).agg(
            F.expr("flatten(collect_list(neighbours)) AS found")
        )
        sort_sql = "sort_array(transform(found, other -> struct(-other.similarity AS distance, other))).other AS found"
        top_neighbours = first_distinct_titles("found", self.ranking.n).alias(
            "neighbours"
        )
        return collected.selectExpr(*id_cols, sort_sql).select(*id_cols, top_neighbours)
