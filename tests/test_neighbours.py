"""Test the nearest-neighbour join against a brute-force search."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from showsift.operators import cells
from showsift.operators.boxtree import BoxTree
from showsift.operators.cell_search import Ranking, search_tile
from showsift.operators.neighbours import NeighbourJoin
from showsift.operators.space import VectorSpace
from showsift.operators.tiles import Tiling
from showsift.sources.records import records_to_df
from tests.brute_force import nearest_titles

VECTOR_SPACE = VectorSpace(("x", "y", "z"), flag_count=2)
SHOW_SCHEMA = "show_id bigint, name string, `group` int, x double, y double, z double, genre_flags string"

SINGLE_CELL_TILING = Tiling()
MULTI_CELL_TILING = Tiling(cell_candidates=64, tile_queries=400)
OVERSIZED_CELL_TILING = Tiling(
    cell_candidates=64, tile_candidates=150, tile_queries=300, max_sample=100
)


def generate_skewed_shows(count: int = 2400) -> list[tuple]:
    """Generate one large and two tiny groups, with duplicate vectors, zero vectors and one title on a third of the rows."""
    rng = np.random.default_rng(0)
    shows = []
    for show_id in rng.permutation(count).tolist():
        coordinates = rng.normal(size=3) if show_id % 4 else rng.integers(0, 2, 3)
        name = "Placeholder" if show_id % 3 == 0 else f"Title {rng.integers(900)}"
        group = 0 if show_id > 8 else 1 if show_id > 2 else -2
        shows.append(
            (
                show_id,
                name,
                group,
                *map(float, coordinates),
                str(rng.choice(["00", "00", "01", "11"])),
            )
        )
    return shows


def generate_near_duplicates(count: int = 2400) -> list[tuple]:
    """Generate shows where a third of the rows share a title and have nearly identical vectors."""
    rng = np.random.default_rng(1)
    return [
        (
            (i, "Copy", 0, 1.0, 1.0, 1 + rng.random() / 100, "00")
            if i % 3 == 0
            else (i, f"Title {i}", 0, *rng.normal(size=3), "00")
        )
        for i in range(count)
    ]


def run_neighbour_search(
    spark, queries, candidates, ranking, tiling
) -> dict[int, list[tuple]]:
    input_dfs = records_to_df(spark, queries, SHOW_SCHEMA), records_to_df(
        spark, candidates, SHOW_SCHEMA
    )
    results = (
        NeighbourJoin(VECTOR_SPACE, ranking, tiling)
        .run(input_dfs[0], ["show_id"], input_dfs[1])
        .collect()
    )
    assert len(results) == len(queries)
    return {
        row.show_id: [tuple(neighbour) for neighbour in row.neighbours]
        for row in results
    }


def brute_force_neighbours(queries, candidates, ranking) -> dict[int, list[tuple]]:
    def vectorize(shows):
        return [(*show[:3], [*show[3:6], *map(int, show[6])]) for show in shows]

    return nearest_titles(
        vectorize(queries), vectorize(candidates), ranking.n, ranking.decimals
    )


@pytest.fixture
def measured_loads(monkeypatch) -> list:
    """Record the cell loads measured in each pass of subsequent joins."""
    loads_by_pass = []
    original_measure_loads = cells.measure_loads

    def record_loads(queries, candidates):
        loads_by_pass.append(original_measure_loads(queries, candidates))
        return loads_by_pass[-1]

    monkeypatch.setattr(cells, "measure_loads", record_loads)
    return loads_by_pass


@pytest.mark.parametrize(
    "tiling",
    [SINGLE_CELL_TILING, MULTI_CELL_TILING, OVERSIZED_CELL_TILING],
    ids=["one", "many", "overfull"],
)
def test_matches_brute_force_for_any_tiling(spark, tiling):
    queries = generate_skewed_shows()
    candidates = [show for show in queries if show[0] > 2 and show[0] % 5]
    assert run_neighbour_search(
        spark, queries, candidates, Ranking(4), tiling
    ) == brute_force_neighbours(queries, candidates, Ranking(4))


def test_ties_after_rounding_are_broken_by_lowest_id(spark):
    shows = generate_skewed_shows(900)
    ranking = Ranking(3, decimals=1)
    assert run_neighbour_search(
        spark, shows, shows, ranking, MULTI_CELL_TILING
    ) == brute_force_neighbours(shows, shows, ranking)


def test_avoids_pairwise_comparison_of_same_title_near_duplicates(
    spark, measured_loads
):
    shows = generate_near_duplicates()
    assert run_neighbour_search(
        spark, shows, shows, Ranking(4), MULTI_CELL_TILING
    ) == brute_force_neighbours(shows, shows, Ranking(4))
    pair_count = sum(
        load.queries * load.candidates
        for loads in measured_loads[-2:]
        for load in loads
    )
    assert pair_count < (len(shows) / 3) ** 2 / 3


def test_frequent_title_is_deduplicated_within_a_tile(spark):
    candidates = generate_near_duplicates(7500)
    queries = candidates[:300]
    assert run_neighbour_search(
        spark, queries, candidates, Ranking(4), SINGLE_CELL_TILING
    ) == brute_force_neighbours(queries, candidates, Ranking(4))


def test_task_code_unpickles_without_importing_showsift():
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'showsift' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((search_tile, VECTOR_SPACE, Ranking(1))),
        check=True,
    )


def test_handles_empty_queries_or_candidates(spark):
    shows = generate_skewed_shows(5)
    assert run_neighbour_search(spark, shows, [], Ranking(2), SINGLE_CELL_TILING) == {
        show[0]: [] for show in shows
    }
    assert run_neighbour_search(spark, [], shows, Ranking(2), SINGLE_CELL_TILING) == {}


def test_box_tree_finds_every_leaf_with_a_point_within_radius():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 6, (500, 3)).astype(float)
    queries = rng.uniform(-1, 7, (50, 3))
    tree = BoxTree.grow(points, leaf_size=2)
    leaf_query_pairs = {
        (leaf, row)
        for leaf, rows in tree.leaves_near(queries, np.full(len(queries), 2.0))
        for row in rows
    }
    query_indices, point_indices = np.nonzero(
        np.square(queries[:, None] - points).sum(axis=2) <= 2.0
    )
    assert (
        set(zip(tree.home_leaves(points)[point_indices], query_indices))
        <= leaf_query_pairs
    )
    assert (
        len(leaf_query_pairs) < len(queries) * len(set(tree.home_leaves(points))) / 10
    )
