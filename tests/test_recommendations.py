"""Check recommendations within and across seeded clusters against a brute-force pairwise comparison."""

import pytest

from showsift.plans.features import SIMILARITY_NUMERIC_COLUMNS
from showsift.queries import search_sql, similarity
from showsift.queries.common import features_from_sources
from showsift.sources.inputs import Sources
from tests import brute_force
from tests.awkward_catalog import HOT_TITLE
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def shows(spark, awkward_dir) -> list:
    return sorted(features_from_sources(Sources(spark, awkward_dir)).rows.collect())


@pytest.fixture(scope="module")
def stored(spark, awkward_dir) -> list:
    return similarity.similar_shows_all(spark, awkward_dir).collect()


def brute_force_recommendations(
    shows: list, clusters: dict[int, int]
) -> dict[int, list[tuple]]:
    vectors = brute_force.to_feature_matrix(shows, SIMILARITY_NUMERIC_COLUMNS)
    seeds = [
        (show.show_id, show.name, clusters.get(show.show_id, 0), vector)
        for show, vector in zip(shows, vectors)
    ]
    candidates = [seed for seed, show in zip(seeds, shows) if show.vote_count >= 10]
    return brute_force.nearest_titles(seeds, candidates, 5, other_names_only=True)


def test_within_cluster_recommendations_match_brute_force(shows, stored):
    clusters = {row.seed_show_id: row.cluster_id for row in stored}
    expected = [
        (seed_id, rank, clusters[seed_id], *neighbour)
        for seed_id, neighbours in brute_force_recommendations(shows, clusters).items()
        for rank, neighbour in list(enumerate(neighbours, 1))
        or [(0, (None, None, None))]
    ]
    assert_same_rows(stored, expected)


def test_single_title_query_matches_bulk_results_and_adds_details(
    spark, awkward_dir, shows, stored
):
    title = max(shows, key=lambda show: show.vote_count).name
    seed_id = next(show.show_id for show in shows if show.name == title)
    columns = "show_id, genres, network, number_of_seasons, vote_average, decade"
    details = f"SELECT {columns} FROM ({search_sql.SEARCH_CATALOG})"
    details = {row[0]: row[1:] for row in run_sql(details, awkward_dir)[1]}
    vote_counts = {show.show_id: show.vote_count for show in shows}
    expected = [
        (
            row.rank,
            seed_id,
            row.cluster_id,
            row.show_id,
            row.name,
            vote_counts[row.show_id],
            row.similarity,
        )
        + details.get(row.show_id, (None,) * 5)
        for row in stored
        if row.seed_show_id == seed_id and row.rank
    ]
    assert expected
    assert_same_rows(similarity.similar_shows(spark, awkward_dir), expected)


def test_title_page_includes_title_and_recommendation_cards(
    spark, awkward_dir, shows, stored
):
    cards = {row[0]: row for row in run_sql(search_sql.SHOW_CARDS, awkward_dir)[1]}
    seed_id = next(show.show_id for show in shows if show.name == HOT_TITLE)
    title_card, *similar_cards = sorted(
        similarity.title_page(spark, awkward_dir, HOT_TITLE).collect()
    )
    assert title_card == (
        0,
        *min(card for card in cards.values() if card[1] == HOT_TITLE),
    )
    assert [card.show_id for card in similar_cards] == [
        row.show_id for row in sorted(stored) if row.seed_show_id == seed_id
    ]
    assert all(
        card[1:] == cards[card.show_id]
        for card in similar_cards
        if card.show_id in cards
    )


def test_catalog_wide_recommendations_match_brute_force(spark, awkward_dir, shows):
    seed_ids = {show.name: show.show_id for show in reversed(shows)}
    exact = brute_force_recommendations(shows, {})
    expected = [
        (title, rank, seed_id, *row)
        for title, seed_id in seed_ids.items()
        for rank, row in enumerate(exact[seed_id], 1)
    ]
    assert_same_rows(similarity.approx_similar_shows(spark, awkward_dir), expected)
