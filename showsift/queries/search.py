"""Queries for the search catalog, its facets and display cards, and genre and multi-filter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showsift.jobs import build, recommend
from showsift.plans import (
    bulk_search,
    catalog,
    features,
    search,
    search_grid,
    summaries,
)
from showsift.plans.clustering import TrainingSet
from showsift.queries.common import (
    catalog_from_sources,
    build_clean_warehouse,
    assign_clusters,
)
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize
from showsift.sources.warehouse import Warehouse

# Well-rated, single-season sagas from the 2010s.
EXAMPLE_SEARCH = search.Filters(
    genre="Saga",
    decade="2010",
    note_min=6.0,
    votes_min=10,
    seasons_min=1,
    seasons_max=1,
)

_SEARCHED_COLUMNS = (*search.RESULT_COLUMNS, "genres", "decade", "number_of_seasons")


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored ``shows_clean`` to one row per show and write it as the search catalog."""
    return build.build_catalog(build_clean_warehouse(spark, data_dir)).select(
        *catalog.CATALOG_COLUMNS
    )


def top_by_genre(
    spark: SparkSession,
    data_dir: str,
    genre: str | None = None,
    n: int = catalog.RESULT_LIMIT,
) -> DataFrame:
    """Return the top-rated titles for ``genre``, or for each genre if omitted. Genres are matched by substring."""
    top_titles = search.top_by_genre(
        _materialize_search_catalog(spark, data_dir),
        None if genre is None else [genre],
        n,
    )
    return top_titles.select("genre", "rank", *search.RESULT_COLUMNS, "genres")


def top_by_genre_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated titles for each genre, matching genre names exactly."""
    top_titles = search.top_by_genre(
        catalog_from_sources(Sources(spark, data_dir), genres=True), exact=True
    )
    return top_titles.select("genre", "rank", *search.RESULT_COLUMNS)


def multi_filter_search(
    spark: SparkSession,
    data_dir: str,
    filters: search.Filters = EXAMPLE_SEARCH,
    n: int = catalog.RESULT_LIMIT,
) -> DataFrame:
    """Return the top titles matching the genre, decade, rating, vote count and season count filters."""
    return search.search(
        catalog_from_sources(Sources(spark, data_dir), genres=True).select(
            *_SEARCHED_COLUMNS
        ),
        filters,
        n,
    )


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for every genre and multi-filter search in the app's request log."""
    sources = Sources(spark, data_dir)
    candidates = materialize(
        bulk_search.select_search_candidates(catalog_from_sources(sources, genres=True))
    )
    return bulk_search.answer_requests(sources["app_requests"], candidates)


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the app requests that return no results, and count them per day, tab and cause."""
    sources = Sources(spark, data_dir)
    show_summaries = features.materialize_inputs(
        summaries.from_sources(sources, genres=True), "genres"
    )
    shows = features.build(show_summaries)
    clustered = assign_clusters(TrainingSet.of(shows).fit_repeatable(), shows)
    warehouse = Warehouse.temporary(spark)
    return recommend.report_unanswered(
        sources["app_requests"],
        catalog.build_entries(show_summaries),
        clustered,
        warehouse,
    )


def search_grid_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top titles for every combination of genre, decade and length in the search form."""
    return recommend.store_search_grid(
        _materialize_search_catalog(spark, data_dir), Warehouse.temporary(spark)
    )


def search_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for every filter combination and rating threshold in the search form, including zero counts."""
    return search_grid.match_counts(_materialize_search_catalog(spark, data_dir))


def best_show_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by weighted rating, keeping the top-ranked show for each title."""
    return search.best_show_per_title(catalog_from_sources(Sources(spark, data_dir)))


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested title to the show to display and the seed show for recommendations."""
    sources = Sources(spark, data_dir)
    shows = summaries.from_sources(sources)
    shows = materialize(
        shows.select(
            "show_id", "name", "adult", "episode_run_time", "vote_count", "vote_average"
        )
    )
    return catalog.look_up_titles(
        sources["app_requests"],
        catalog.build_entries(shows),
        features.filter_eligible(shows),
    )


def show_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display card fields for every show in the catalog."""
    return catalog.cards(
        catalog_from_sources(Sources(spark, data_dir), genres=True, network=True)
    )


def genre_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres available as search filters."""
    return catalog.genre_facet(
        catalog_from_sources(Sources(spark, data_dir), genres=True)
    )


def decade_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decades available as search filters."""
    return catalog.decade_facet(catalog_from_sources(Sources(spark, data_dir)))


def title_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that a user can request recommendations for, ordered by name."""
    return catalog.title_facet(
        features.filter_eligible(summaries.from_sources(Sources(spark, data_dir)))
    )


def _materialize_search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        catalog_from_sources(Sources(spark, data_dir), genres=True).select(
            *_SEARCHED_COLUMNS
        )
    )
