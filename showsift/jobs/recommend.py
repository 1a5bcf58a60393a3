"""Serve recommendations and search results from the stored tables, on demand or precomputed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.concurrency import run_concurrently
from showsift.jobs.build import CATALOG, CLUSTERED, load_clusters
from showsift.operators.reshape import union_with_label
from showsift.operators.small_sides import KeySet
from showsift.plans import bulk_search, search, search_grid, similarity, unanswered
from showsift.plans.catalog import RESULT_LIMIT, cards
from showsift.plans.features import Features
from showsift.sources.scratch import materialize
from showsift.sources.tables import Layout
from showsift.sources.warehouse import Warehouse

RECOMMENDATIONS = "recommendations"
SEARCH_GRID = "search_grid"
UNANSWERED = "unanswered_requests"

_SEED_LAYOUT = Layout(sort_by=["seed_show_id"])


def similar_shows(
    warehouse: Warehouse, title: str | None, n: int = RESULT_LIMIT
) -> DataFrame:
    """Return the ``n`` titles most similar to ``title``, or no rows if it is unknown."""
    return similarity.similar_to_title(
        load_clusters(warehouse), warehouse[CATALOG].read(), title, n
    )


def title_page(
    warehouse: Warehouse, title: str | None, n: int = RESULT_LIMIT
) -> DataFrame:
    """Return the cards for a title's page: the title at rank 0, if it is in the catalog, and its recommendations.

    A recommended show that is missing from the catalog falls back to the decade in the model's features.
    """
    catalog = warehouse[CATALOG].read()
    title_entry = catalog.filter(F.col("name") == title).orderBy("show_id").limit(1)
    similar = similarity.similar_to_title(
        load_clusters(warehouse), catalog, title, n, "decade"
    )
    similar = similar.withColumn(
        "decade", F.expr("coalesce(decade_clean, nullif(decade, 0))")
    )
    return cards(title_entry.withColumn("rank", F.lit(0)), "rank").union(
        cards(similar, "rank")
    )


def top_by_genre(
    warehouse: Warehouse,
    genre: str | None = None,
    n: int = RESULT_LIMIT,
    *,
    exact: bool = False,
) -> DataFrame:
    """Return the top ``n`` titles for ``genre``, or for every genre if it is None."""
    return search.top_by_genre(
        warehouse[CATALOG].read(), None if genre is None else [genre], n, exact=exact
    )


def find_shows(
    warehouse: Warehouse,
    filters: search.Filters = search.Filters(),
    n: int = RESULT_LIMIT,
) -> DataFrame:
    """Return the top ``n`` titles that match the filters."""
    return search.search(warehouse[CATALOG].read(), filters, n)


def store_recommendations(
    clustered: Features, warehouse: Warehouse, n: int = RESULT_LIMIT
) -> DataFrame:
    """Store the top ``n`` recommendations for every show. A show with no candidates gets a row with rank 0."""
    return warehouse.store(
        RECOMMENDATIONS,
        similarity.recommendations(clustered, clustered.rows, n),
        _SEED_LAYOUT,
    )


def store_search_grid(
    catalog: DataFrame, warehouse: Warehouse, n: int = RESULT_LIMIT
) -> DataFrame:
    """Store the results for every combination of search form options, using the default slider values."""
    return warehouse.store(SEARCH_GRID, search_grid.top_lists(catalog, n))


def current_recommendations(warehouse: Warehouse, n: int = RESULT_LIMIT) -> DataFrame:
    """Return the stored recommendations, refreshing them first if they are stale relative to ``shows_clustered``.

    After incremental updates, only the seeds that may be affected are recomputed. A full recompute runs if
    the table is missing, was built for a different ``n``, or the shows have been reclustered.
    """
    table = warehouse[RECOMMENDATIONS]
    source = warehouse[CLUSTERED]
    stored_metadata = table.notes()
    metadata = {"clusters": source.version(), "n": n}
    if stored_metadata != metadata:
        clustered = load_clusters(warehouse)
        changed = (
            source.changed_since(stored_metadata["clusters"])
            if stored_metadata.get("n") == n
            else None
        )
        if changed is None:
            table.supersede(
                similarity.recommendations(clustered, clustered.rows, n),
                _SEED_LAYOUT,
                metadata,
            )
        else:
            seeds = KeySet.of(
                similarity.affected_seeds(
                    table.read(), clustered, KeySet.of(changed), n
                )
            )
            recommendations = similarity.recommendations(
                clustered, seeds.select(clustered.rows), n
            )
            table.replace(recommendations, seeds.keys.toDF("seed_show_id"), metadata)
    return table.read()


def current_search_grid(warehouse: Warehouse, n: int = RESULT_LIMIT) -> DataFrame:
    """Return the stored search grid, rebuilding it first if it is missing or if ``n`` or the catalog has changed."""
    table = warehouse[SEARCH_GRID]
    metadata = {"catalog": warehouse[CATALOG].version(), "n": n}
    if table.notes() != metadata:
        table.supersede(
            search_grid.top_lists(warehouse[CATALOG].read(), n), notes=metadata
        )
    return table.read()


def update_precomputed(warehouse: Warehouse) -> None:
    """Refresh the recommendations and search grid tables, skipping any that don't exist."""
    updates = [
        partial(update, warehouse, warehouse[name].notes().get("n", RESULT_LIMIT))
        for name, update in (
            (RECOMMENDATIONS, current_recommendations),
            (SEARCH_GRID, current_search_grid),
        )
        if warehouse[name].exists()
    ]
    run_concurrently(warehouse.spark, updates)


def serve(
    requests: DataFrame, warehouse: Warehouse, n: int = RESULT_LIMIT
) -> DataFrame:
    """Serve title, genre and search requests, labelling each result with its ``source``.

    Titles and predefined search form options are looked up in the precomputed tables. Only the remaining
    requests search the catalog. A request with no results gets a row with rank 0.
    """
    catalog = warehouse[CATALOG].read()
    keyed_requests = search_grid.with_grid_key(requests, catalog)
    handlers = {
        RECOMMENDATIONS: lambda: similarity.look_up_requests(
            requests, load_clusters(warehouse), current_recommendations(warehouse, n)
        ),
        SEARCH_GRID: lambda: search_grid.look_up_grid_results(
            keyed_requests.filter("choice IS NOT NULL"),
            current_search_grid(warehouse, n),
        ),
        "catalog": lambda: bulk_search.answer_requests(
            keyed_requests.filter("choice IS NULL"),
            materialize(bulk_search.select_search_candidates(catalog, n)),
            n,
        ),
    }
    results = run_concurrently(warehouse.spark, handlers.values())
    by_source = {
        source: df.select("request_id", "rank", "show_id", "name")
        for source, df in zip(handlers, results)
    }
    return union_with_label(by_source, "source").select(
        "request_id", "rank", "source", "show_id", "name"
    )


def report_unanswered(
    requests: DataFrame, catalog: DataFrame, clustered: Features, warehouse: Warehouse
) -> DataFrame:
    """Store each unanswered request with its cause, and return counts by day, tab and cause."""
    stored = warehouse.store(
        UNANSWERED, unanswered.find_unanswered_requests(requests, catalog, clustered)
    )
    return unanswered.daily_counts(stored, requests)
