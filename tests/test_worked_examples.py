"""Tests on a five-show dataset, small enough to compute every expected row by hand."""

import re
from datetime import date, datetime
from unittest import mock

import pytest

from showsift.jobs import build, merge, recommend, refresh
from showsift.plans import similarity
from showsift.plans.search import Filters
from showsift.queries import cleaning, search
from showsift.queries.similarity import recommendation_quality
from showsift.sources.inputs import Sources
from showsift.sources.tables import Table
from showsift.sources.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    get_executed_plan,
    make_request,
    settings,
    show,
    stopping,
    write_tables,
)

# Four single-season "Saga" shows from 1995 form one cluster, where similarity depends only on vote count.
# "Unrated" is excluded from the catalog because its adult flag is null. "Loner" is the only show in its cluster.
TABLES = {
    "shows": [
        show(1, "First"),
        show(2, "Second"),
        show(3, "Unrated", adult=None),
        show(4, "Far"),
        show(5, "Loner", seasons=9),
    ],
    "show_votes": [
        (1, 100, 8.0),
        (2, 110, 8.0),
        (3, 300, 8.0),
        (4, 320, 8.0),
        (5, 20, 4.0),
        (99, 1, 1.0),
    ],
    "genres": [(1, 1), (2, 1), (3, 1), (4, 1), (5, 7)],
    "genre_types": [(1, "Saga")],
    "status_types": [(1, "Ended")],
    "show_types": [(1, "Staged")],
    "air_dates": [
        *[(n, 1, date(1995, 1, 1)) for n in range(1, 5)],
        (1, 0, date(1994, 12, 31)),
    ],
    "app_requests": [
        make_request(1, "title", "First"),
        make_request(2, "title", "Loner"),
        make_request(3, "title", "Unrated"),
        *[make_request(4, "title", "first")] * 2,
        make_request(5, "search", genre="Saga", note_min=6.0, seasons=(1, 1)),
        make_request(6, "search", genre="Farce", votes_min=400),
        make_request(7, "search", genre="Farce", decade="1800"),
        make_request(8, "search", genre="Saga", decade="2000"),
        make_request(9, "search", note_min=9.0, seasons=(2, 3)),
        make_request(10, "search", note_min=6.0, seasons=(8, 999)),
        make_request(11, "genre"),
        make_request(12, "Genre", genre="Saga"),
    ],
    # The feed marks "Second" as adult and inserts show 99, which previously appeared only in show_votes.
    "show_feed": [
        (1, datetime(2025, 3, 1), "2,Second,1.0,1,10,30,1,1,1,"),
        (2, datetime(2025, 3, 1), "99,New,1.0,9,,,,,,"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def built(spark, folder) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build.rebuild_all(Sources(spark, folder), warehouse, seed=None)
    return warehouse


def test_title_page_includes_decade_for_recommendation_not_in_catalog(built):
    cards = {card.name: card for card in recommend.title_page(built, "Far").collect()}
    assert (
        cards["Unrated"].rank,
        cards["Unrated"].decade_label,
        cards["Unrated"].votes,
    ) == (1, "1990s", 300)


def test_search_filters_are_pushed_down(spark, built):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            recommend.find_shows(built, Filters("Saga", "1990", 6.0, 10, 1, 3))
        )
    pushed_filters = re.search(r"PushedFilters: \[(.*?)]", plan)[1]
    for predicate in (
        "EqualTo(decade,1990)",
        "OrEqual(vote_average,6.0)",
        "LessThanOrEqual(number_of_seasons,3)",
    ):
        assert predicate in pushed_filters
    assert [
        recommend.find_shows(built, Filters(decade=decade)).count()
        for decade in (1990, "01990", "x")
    ] == [3, 0, 0]


def test_similar_shows_prunes_partitions_and_pushes_down_show_ids(spark, built):
    with mock.patch.object(
        similarity, "top_titles", side_effect=similarity.top_titles
    ) as top_titles_spy:
        similar_df = recommend.similar_shows(built, "First")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert re.search(
            r"PartitionFilters: \[[^]]*cluster_id#\d+ = 0",
            get_executed_plan(top_titles_spy.call_args.args[0]),
        )
        assert "In(show_id, [2,3,4])" in get_executed_plan(similar_df)


def test_serve_routes_each_request_to_expected_source(spark, folder, built):
    responses_df = recommend.serve(
        Sources(spark, folder)["app_requests"], built, n=1
    ).select("request_id", "source", "name")
    title_rows = [
        (n, "recommendations", name)
        for n, name in enumerate(["Second", None, "Far", None], 1)
    ]
    catalog_rows = [(n, "catalog", None) for n in (6, 7, 8, 9, 11)]
    assert_same_rows(
        responses_df,
        [
            *title_rows,
            (5, "search_grid", "Far"),
            (10, "search_grid", None),
            *catalog_rows,
        ],
    )
    versions = [
        built[name].version()
        for name in (recommend.RECOMMENDATIONS, recommend.SEARCH_GRID)
    ]
    recommend.update_precomputed(built)
    assert [
        built[name].version()
        for name in (recommend.RECOMMENDATIONS, recommend.SEARCH_GRID)
    ] == versions


def test_failed_refresh_resumes_and_recomputes_only_affected_seeds(
    spark, folder, warehouse, tmp_path
):
    sources = Sources(spark, folder)
    table = warehouse[recommend.RECOMMENDATIONS]
    build.rebuild_all(sources, warehouse, seed=None)
    recommend.current_recommendations(warehouse, n=1)
    merged_sources = merge.apply_logs(sources, warehouse)
    version_before = table.version()
    with stopping(Table, "replace", recommend.RECOMMENDATIONS), pytest.raises(
        SimulatedJobFailure
    ):
        refresh.refresh_all(merged_sources, warehouse)
    assert_same_rows(
        refresh.refresh_all(merged_sources, warehouse).select("show_id", "change"),
        [(2, "removed")],
    )
    assert_same_rows(table.changed_since(version_before), [(1,), (2,), (99,)])
    (exported_df,) = warehouse.export(
        [recommend.RECOMMENDATIONS], str(tmp_path / "plain")
    ).values()
    expected = [(1, "Unrated"), (3, "Far"), (4, "Unrated"), (5, None), (99, "Loner")]
    assert_same_rows(exported_df.select("seed_show_id", "name"), expected)


def test_unanswered_requests_reports_every_cause(spark, folder):
    causes = [("title", cause, 1, 4) for cause in ("no_candidates", "unknown_title")]
    causes += [
        ("search", cause, 1, 6)
        for cause in ("votes", "genre", "decade", "rating", "seasons")
    ]
    causes += [("genre", "genre", 1, 1), ("Genre", "unknown_tab", 1, 1)]
    assert_same_rows(
        search.unanswered_requests(spark, folder),
        [(date(2025, 3, 1), *cause) for cause in causes],
    )


def test_premiere_audit(spark, folder):
    premiere = date(1995, 1, 1)
    day_before = date(1994, 12, 31)
    anomalies = [
        (1, 2, day_before, premiere, 1, premiere, "aired_earlier"),
        (5, 0, None, None, 0, None, "undated"),
    ]
    assert_same_rows(
        cleaning.premiere_audit(spark, folder),
        anomalies + [(n, 1, premiere, premiere, 1, premiere, "ok") for n in (2, 3, 4)],
    )


def test_orphan_references(spark, folder):
    expected = [("show_votes", "show_id", 99, 1), ("genres", "genre_type_id", 7, 1)]
    assert_same_rows(cleaning.orphan_references(spark, folder), expected)


def test_title_lookup(spark, folder):
    in_catalog = [("First", 1, 1, 1, 100, 8.0, 1), ("Loner", 1, 1, 5, 20, 4.0, 5)]
    not_in_catalog = [
        ("Unrated", 1, 0, None, None, None, 3),
        ("first", 1, 0, None, None, None, None),
    ]
    assert_same_rows(search.title_lookup(spark, folder), in_catalog + not_in_catalog)


def test_search_grid_counts(spark, folder):
    counts = {
        row[:4]: row.show_count
        for row in search.search_grid_counts(spark, folder).collect()
    }
    assert len(counts) == 2 * 2 * 5 * 21
    assert [
        counts["Tous", "Toutes", "all", rating] for rating in (0, 4, 4.5, 8, 8.5)
    ] == [4, 4, 3, 3, 0]
    assert (counts["Saga", "1990", "mini", 6], counts["Tous", "1990", "long", 0]) == (
        3,
        0,
    )


def test_recommendation_quality(spark, folder):
    assert_same_rows(
        recommendation_quality(spark, folder),
        [(0, 2, 6, 6, 8, 6, 0.75), (1, 1, 0, 0, 4, 0, 0.0)],
    )
