"""Tests for filtered search, for both single and bulk requests."""

from showsift.plans import bulk_search, search
from showsift.queries.common import catalog_from_sources
from showsift.sources.inputs import Sources
from showsift.sources.records import records_to_df
from showsift.sources.schemas import SCHEMAS
from showsift.sources.scratch import materialize
from tests.support import assert_same_rows, make_request


def test_search_on_pruned_candidates_matches_full_catalog_search(spark, monkeypatch):
    catalog_df = materialize(
        spark.range(30_000)
        .selectExpr(
            "id AS show_id",
            "if(id % 3 = 0, 'Placeholder', concat('Title ', id % 9000)) AS name",
            "if(id % 50 = 0, NULL, pmod(hash(id, 1), 111) / 10 - 1) AS vote_average",
            "int(1 + pmod(hash(id, 2), 30) * pmod(hash(id, 3), 30)) AS vote_count",
            "element_at(array('Saga', 'Farce, Saga', 'Farce'), int(1 + pmod(hash(id, 4), 3))) AS genres",
            "int(2000 + id % 2 * 10) AS decade",
            "int(1 + id % 4 DIV 2) AS number_of_seasons",
        )
        .selectExpr(
            "*", "vote_average * (vote_count / (vote_count + 100D)) AS vote_quality"
        )
    )
    searches = [
        search.Filters(),
        search.Filters("Saga", "2010", 9.95, 0),
        search.Filters("Farce", None, 0.0, 842, 2, 2),
        search.Filters("Tous", "Toutes", 7.3, 791, 1, 3),
    ]
    candidates_df = materialize(bulk_search.select_search_candidates(catalog_df))
    assert candidates_df.count() < 1000
    requests = [
        (i, None, "search", None, *vars(filters).values())
        for i, filters in enumerate(searches)
    ]
    expected = [
        (i, *row)
        for i, filters in enumerate(searches)
        for row in search.search(catalog_df, filters)
        .select("rank", *search.RESULT_COLUMNS)
        .collect()
    ]
    assert len(expected) == 20
    requests = records_to_df(spark, requests, SCHEMAS["app_requests"])
    monkeypatch.setattr(bulk_search, "_PAGE_ROWS", 3)
    assert_same_rows(bulk_search.answer_requests(requests, candidates_df), expected)


def test_bulk_search_paginates_when_catalog_cannot_be_pruned(spark):
    constant_cols = [
        "'Saga' AS genres",
        "2000 AS decade",
        "1 AS number_of_seasons",
        "100 AS vote_count",
    ]
    increasing_cols = [
        "id AS show_id",
        "string(id div 2) AS name",
        "id / 1000 AS vote_average",
        "id / 2000 AS vote_quality",
    ]
    candidates_df = materialize(
        bulk_search.select_search_candidates(
            spark.range(10_000).selectExpr(*constant_cols, *increasing_cols)
        )
    )
    requests_df = records_to_df(
        spark,
        [make_request(1, "search"), make_request(2, "search", note_min=9.997)],
        SCHEMAS["app_requests"],
    )
    results_df = bulk_search.answer_requests(requests_df, candidates_df, n=3).select(
        "request_id", "rank", "show_id"
    )
    assert candidates_df.count() == 10_000
    assert_same_rows(
        results_df,
        [(1, 1, 9999), (1, 2, 9997), (1, 3, 9995), (2, 1, 9999), (2, 2, 9997)],
    )


def test_null_ratings_are_included_only_when_rating_filter_is_disabled(
    spark, awkward_dir
):
    catalog_df = materialize(
        catalog_from_sources(Sources(spark, awkward_dir), genres=True)
    )
    all_rows = sorted(
        search.search(catalog_df, search.Filters(note_min=0), n=500).collect()
    )
    rated_rows = search.search(catalog_df, search.Filters(note_min=-1), n=500).collect()
    assert all_rows[-1].vote_average is None
    assert len(rated_rows) == sum(row.vote_average is not None for row in all_rows)


def test_top_by_genre_supports_substring_and_exact_match(spark, awkward_dir):
    catalog_df = materialize(
        catalog_from_sources(Sources(spark, awkward_dir), genres=True)
    )
    assert search.top_by_genre(catalog_df, ["Cycle"], n=2).count() == 2
    assert search.top_by_genre(catalog_df, ["Cycle"], exact=True).isEmpty()
    assert {
        row.genre
        for row in search.top_by_genre(catalog_df, ["Law, Order"], exact=True).collect()
    } == {"Law, Order"}
