"""Check that every deterministic query returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from showsift.queries import (
    cleaning,
    cleaning_sql,
    clustering,
    clustering_sql,
    profiling,
    profiling_sql,
    search,
    search_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from tests.support import assert_matches_sql, show, write_tables

REFERENCE_SQL = {
    cleaning.clean_shows: cleaning_sql.CLEAN_SHOWS,
    cleaning.rebuild_all_tables: cleaning_sql.REBUILT_TABLE_SIZES,
    cleaning.dedup_shows: cleaning_sql.DEDUP_SHOWS,
    cleaning.first_air_dates: cleaning_sql.FIRST_AIR_DATES,
    cleaning.rejected_shows: cleaning_sql.REJECTED_SHOWS,
    cleaning.repeated_keys: cleaning_sql.REPEATED_KEYS,
    cleaning.orphan_references: cleaning_sql.ORPHAN_REFERENCES,
    cleaning.premiere_audit: cleaning_sql.PREMIERE_AUDIT,
    cleaning.eligibility_report: cleaning_sql.ELIGIBILITY_REPORT,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.stage_row_counts: profiling_sql.STAGE_ROW_COUNTS,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.most_popular: profiling_sql.MOST_POPULAR,
    profiling.genre_distribution: profiling_sql.GENRE_DISTRIBUTION,
    profiling.network_distribution: profiling_sql.NETWORK_DISTRIBUTION,
    profiling.status_distribution: profiling_sql.STATUS_DISTRIBUTION,
    profiling.decade_distribution: profiling_sql.DECADE_DISTRIBUTION,
    profiling.join_fanout: profiling_sql.JOIN_FANOUT,
    profiling.airings_by_genre_decade: profiling_sql.AIRINGS_BY_GENRE_DECADE,
    clustering.show_features: clustering_sql.SHOW_FEATURES,
    clustering.feature_scaling_stats: clustering_sql.FEATURE_SCALING_STATS,
    clustering.scaled_features: clustering_sql.SCALED_FEATURES,
    clustering.repeatable_clusters: clustering_sql.REPEATABLE_CLUSTERS,
    clustering.cluster_quality: clustering_sql.CLUSTER_QUALITY,
    clustering.cluster_profiles: clustering_sql.CLUSTER_PROFILES,
    clustering.label_silhouettes: clustering_sql.LABEL_SILHOUETTES,
    similarity.cosine_scores: similarity_sql.COSINE_SCORES,
    similarity.answer_title_requests: similarity_sql.TITLE_ANSWERS,
    similarity.similar_shows_scaled: similarity_sql.SIMILAR_SHOWS_SCALED,
    similarity.similar_shows_unclustered: similarity_sql.SIMILAR_SHOWS_UNCLUSTERED,
    similarity.recommendation_quality: similarity_sql.RECOMMENDATION_QUALITY,
    similarity.recommendation_coverage: similarity_sql.RECOMMENDATION_COVERAGE,
    search.search_catalog: search_sql.SEARCH_CATALOG,
    search.top_by_genre: search_sql.TOP_BY_GENRE,
    search.top_by_genre_exact: search_sql.TOP_BY_GENRE_EXACT,
    search.multi_filter_search: search_sql.MULTI_FILTER_SEARCH,
    search.answer_search_requests: search_sql.SEARCH_ANSWERS,
    search.search_grid_top: search_sql.SEARCH_GRID_TOP,
    search.search_grid_counts: search_sql.SEARCH_GRID_COUNTS,
    search.best_show_per_title: search_sql.BEST_SHOW_PER_TITLE,
    search.title_lookup: search_sql.TITLE_LOOKUP,
    search.show_cards: search_sql.SHOW_CARDS,
    search.genre_facet: search_sql.GENRE_FACET,
    search.decade_facet: search_sql.DECADE_FACET,
    search.title_facet: search_sql.TITLE_FACET,
    updates.parse_show_records: updates_sql.PARSED_RECORDS,
    updates.upsert_shows: updates_sql.UPSERTED_SHOWS,
    updates.upsert_votes: updates_sql.UPSERTED_VOTES,
    updates.refresh_clean_shows: updates_sql.REFRESHED_CLEAN_SHOWS,
    updates.refresh_search_catalog: updates_sql.CATALOG_CHANGES,
    updates.assign_new_shows: updates_sql.NEW_SHOW_CLUSTERS,
    updates.retrain_clusters: updates_sql.CLUSTER_MOVES,
    updates.refresh_recommendations: updates_sql.REFRESHED_RECOMMENDATIONS,
    updates.serve_stored_answers: updates_sql.SERVED_ANSWERS,
    search.unanswered_requests: streams_sql.UNANSWERED_COUNTS,
    streams.stream_show_records: streams_sql.DAILY_RECORD_COUNTS,
    streams.stream_premiere_decades: streams_sql.PREMIERE_DECADES,
    streams.stream_top_by_genre: streams_sql.CURRENT_TOP_BY_GENRE,
    streams.stream_app_requests: streams_sql.REQUEST_ANSWERS,
    streams.stream_cluster_assignment: streams_sql.RECORD_CLUSTERS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected SQL comparisons concurrently, since one query on this small dataset leaves most cores idle."""

    def compare_with_sql(query) -> None:
        assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)

    selected = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.obj is test_on_awkward_rows
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare_with_sql, query) for query in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_on_awkward_rows(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    "query",
    [
        profiling.numeric_summary,
        clustering.cluster_quality,
        similarity.answer_title_requests,
    ],
)
def test_matches_sql_on_single_show_without_genres(spark, tmp_path, query):
    request = (1, datetime(2025, 3, 1), "title", "Alone", *[None] * 6)
    data_dir = write_tables(
        tmp_path,
        shows=[show(1, "Alone")],
        show_votes=[(1, 20, 5.0)],
        app_requests=[request],
    )
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.repeated_keys,
        profiling.stage_row_counts,
        clustering.repeatable_clusters,
        search.top_by_genre,
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, query):
    data_dir = write_tables(tmp_path)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
