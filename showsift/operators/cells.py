"""Partition large groups of vectors into cells of similar direction for the nearest-neighbour join."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.operators.batches import group_indices_by_value
from showsift.operators.boxtree import BoxTree
from showsift.operators.cell_search import unit_vectors
from showsift.operators.reshape import union_with_label
from showsift.operators.space import VectorSpace

# Maps each large group to a tree whose leaves are its cells. Rows in all other groups are assigned to cell 0.
Forest = Mapping[int, BoxTree]

MAX_CELLS = 200_000
_SAMPLE_PER_CELL = 32


class GroupLoad(NamedTuple):
    group: int
    cell: int
    queries: int
    candidates: int


class Sample(NamedTuple):
    points: np.ndarray
    groups: np.ndarray
    names: list[str]


def measure_loads(queries: DataFrame, candidates: DataFrame) -> list[GroupLoad]:
    """Count the queries and candidates in each cell that has at least one query."""
    sides = {"queries": queries, "candidates": candidates}
    combined_df = union_with_label(
        {name: side_df.select("group", "cell") for name, side_df in sides.items()},
        "side",
    )
    counts_df = combined_df.groupBy("group", "cell").agg(
        *[F.expr(f"count_if(side = '{name}') AS {name}") for name in sides]
    )
    loads = counts_df.filter("queries > 0").take(MAX_CELLS + 1)
    if len(loads) > MAX_CELLS:
        raise ValueError(f"the groups fall into more than {MAX_CELLS} cells")
    return [GroupLoad(*load) for load in loads]


def draw_sample(
    candidates: DataFrame,
    space: VectorSpace,
    group_sizes: Mapping[int, int],
    cell_size: int,
    max_sample: int,
) -> Sample:
    """Sample a few candidates per target cell from the given groups. Hitting ``max_sample`` results in larger cells."""
    fraction = min(
        1.0, _SAMPLE_PER_CELL / cell_size, max_sample / sum(group_sizes.values())
    )
    sample_table = (
        candidates.filter(F.col("group").isin(list(group_sizes)))
        .sample(fraction, seed=0)
        .toArrow()
    )
    return Sample(
        unit_vectors(space.matrix(sample_table)),
        sample_table["group"].to_numpy(),
        sample_table["name"].to_pylist(),
    )


def build_forest(sample: Sample) -> Forest:
    return {
        group: BoxTree.grow(sample.points[rows], _SAMPLE_PER_CELL)
        for group, rows in group_indices_by_value(sample.groups)
    }


def find_dominant_titles(forest: Forest, sample: Sample, limit: int) -> list[str]:
    """Return up to ``limit`` titles that dominate a cell in the sample, in descending order of cells dominated."""
    cell_keys = list(
        zip(sample.groups, _locate_cells(forest, sample.points, sample.groups))
    )
    cell_sizes = Counter(cell_keys)
    title_counts = Counter(zip(cell_keys, sample.names))
    dominant_titles = [
        name
        for (cell_key, name), count in title_counts.items()
        if count > 0.75 * max(cell_sizes[cell_key], _SAMPLE_PER_CELL / 2)
    ]
    return [name for name, _ in Counter(dominant_titles).most_common(limit)]


def assign_cell(space: VectorSpace, forest: Forest) -> Column:
    """Return a column with each row's cell id within its group."""
    return space.apply(
        lambda vectors, groups: pa.array(
            _locate_cells(forest, unit_vectors(vectors), groups)
        ),
        "int",
        "group",
    )


def fit_boxes(forest: Forest, space: VectorSpace, candidates: DataFrame) -> Forest:
    """Expand the cells' sample-based bounding boxes to cover all ``candidates``."""

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            cells = batch["cell"].to_numpy()
            starts = np.flatnonzero(
                np.append(True, (np.diff(groups) != 0) | (np.diff(cells) != 0))
            )
            points = unit_vectors(space.matrix(batch))
            low = np.minimum.reduceat(points, starts)
            high = np.maximum.reduceat(points, starts)
            yield pa.record_batch(
                dict(
                    group=groups[starts],
                    cell=cells[starts],
                    low=list(low),
                    high=list(high),
                )
            )

    def aggregate_elementwise(agg_name: str, col_name: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_name}({col_name}[{axis}])' for axis in range(space.width))}) AS {col_name}"
        )

    large_groups_df = candidates.filter(F.col("group").isin(list(forest))).select(
        "group", "cell", *space.columns
    )
    boxes = (
        large_groups_df.sortWithinPartitions("group", "cell")
        .mapInArrow(
            compute_bounds,
            "`group` int, cell int, low array<double>, high array<double>",
        )
        .groupBy("group", "cell")
        .agg(aggregate_elementwise("min", "low"), aggregate_elementwise("max", "high"))
        .toArrow()
    )
    groups, cells, low, high = (column.to_numpy() for column in boxes.columns)
    return {
        group: forest[group].with_leaf_boxes(
            cells[rows], np.stack(low[rows]), np.stack(high[rows])
        )
        for group, rows in group_indices_by_value(groups)
    }


def _locate_cells(forest: Forest, points: np.ndarray, groups: np.ndarray) -> np.ndarray:
    cell_ids = np.zeros(len(groups), np.int32)
    for group, rows in group_indices_by_value(groups):
        if group in forest:
            cell_ids[rows] = forest[group].home_leaves(points[rows])
    return cell_ids
