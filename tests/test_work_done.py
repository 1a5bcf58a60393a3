"""Check that builds, refreshes and precomputation avoid redundant work."""

from datetime import datetime
from pathlib import Path
from unittest import mock

from showsift.functions.genres import genre_flags
from showsift.jobs import build, merge, refresh
from showsift.operators.cells import GroupLoad
from showsift.operators.small_sides import KeySet
from showsift.operators.tiles import Tiling
from showsift.plans import catalog, search_grid, similarity, summaries
from showsift.plans.clustering import TrainingSet
from showsift.plans.features import SIMILARITY_NUMERIC_COLUMNS, Features
from showsift.sources.inputs import Sources
from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize
from tests.support import assert_same_rows, show, write_tables


def make_shows_with_increasing_popularity(spark, count: int) -> Features:
    """Build a single cluster of shows whose features differ only in popularity, which increases with show_id."""
    constant_cols = [
        f"50 AS {column}"
        for column in SIMILARITY_NUMERIC_COLUMNS
        if column != "popularity"
    ]
    columns = [
        "id AS show_id",
        "string(id) AS name",
        "double(id) AS popularity",
        *constant_cols,
        "'1' AS genre_flags",
    ]
    return Features(
        spark.range(count, numPartitions=6).selectExpr(*columns, "0 AS cluster_id"),
        ("A",),
    )


def test_seeds_recommending_changed_show_are_flagged_without_neighbour_search(spark):
    clustered = make_shows_with_increasing_popularity(spark, 30)
    recommendations_df = materialize(
        similarity.recommendations(clustered, clustered.rows, 2)
    )
    changed_keys = KeySet(records_to_df(spark, [(10,)], "show_id bigint"))
    with mock.patch.object(
        similarity, "neighbour_lists", wraps=similarity.neighbour_lists
    ) as search_spy:
        affected_df = similarity.affected_seeds(
            recommendations_df, clustered, changed_keys, 2
        )
    assert_same_rows(affected_df.distinct(), [(9,), (10,), (11,)])
    assert {row.show_id for row in search_spy.call_args.args[1].collect()} == set(
        range(30)
    ) - {9, 10, 11}


def test_search_grid_prunes_to_top_titles_per_group_before_expanding_filters(spark):
    rows = [
        (
            i,
            f"Title {i // 4}",
            "Drama",
            1990,
            2 + i % 2,
            8.0,
            5 if i < 4 else 50,
            100.0 - i,
        )
        for i in range(80)
    ]
    schema = """show_id bigint, name string, genres string, decade int, number_of_seasons int,
        vote_average double, vote_count int, vote_quality double"""
    with mock.patch.object(
        search_grid, "_choices", wraps=search_grid._choices
    ) as choices_spy:
        grid_df = search_grid.top_lists(records_to_df(spark, rows, schema), 2)
    assert_same_rows(grid_df.select("rank", "show_id"), [(1, 4), (2, 8)] * 8)
    assert choices_spy.call_args.args[0].count() == 2


def test_build_and_refresh_each_summarize_cleaned_shows_once(
    spark, tmp_path, warehouse, monkeypatch
):
    summarize_spy = mock.Mock(wraps=summaries.from_clean)
    for module in (summaries, catalog):
        monkeypatch.setattr(module, "from_clean", summarize_spy)
    votes = [(1, 20, 5.0), (2, 30, 6.0), (2, 0, 9.0)]
    vote_updates = [(1, datetime(2025, 3, 1), 1, 40, 7.0)]
    data_dir = write_tables(
        tmp_path / "data",
        shows=[show(1), show(2)],
        show_votes=votes,
        vote_updates=vote_updates,
    )
    build.rebuild_all(Sources(spark, data_dir), warehouse, seed=None)
    assert summarize_spy.call_count == 1
    refresh.refresh_all(
        merge.apply_logs(Sources(spark, data_dir), warehouse), warehouse
    )
    assert summarize_spy.call_count == 2
    for table in (build.CATALOG, build.CLUSTERED):
        assert_same_rows(
            warehouse[table].read().select("show_id", "vote_count"), [(1, 40), (2, 30)]
        )


def test_small_cluster_is_stored_in_one_file(spark, warehouse):
    features = make_shows_with_increasing_popularity(spark, 30)
    build.store_clusters(
        warehouse, TrainingSet.of(features).fit_repeatable(1), features
    )
    assert (
        len(list(Path(warehouse.path(build.CLUSTERED)).glob("cluster_id=0/*.parquet")))
        == 1
    )


def test_tiling_splits_only_oversized_cells():
    assert Tiling().slices_and_shards(
        GroupLoad(0, 0, queries=80_000, candidates=40_000)
    ) == (1, 1)
    assert Tiling().slices_and_shards(
        GroupLoad(0, 0, queries=10**6, candidates=10**6)
    ) == (4, 2)


def test_genre_flags_avoid_interpreted_higher_order_functions(spark):
    shows_df = records_to_df(
        spark,
        [(1, ["A", "It's"]), (2, []), (3, None), (4, [None, "B"])],
        "id int, names array<string>",
    )
    flags = genre_flags("names", ["A", "B", "It's"])
    expected = [(1, "101", ""), (2, "000", ""), (3, "000", ""), (4, "010", "")]
    assert_same_rows(shows_df.select("id", flags, genre_flags("names", [])), expected)
    assert "transform" not in str(flags)
