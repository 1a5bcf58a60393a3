"""Queries for similar-show recommendations and their quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showsift.jobs import build, recommend
from showsift.plans import catalog, features, similarity, summaries
from showsift.plans.clustering import DEFAULT_SEED, TrainingSet
from showsift.queries.common import (
    assign_clusters,
    features_from_sources,
    fit_deterministic_model,
    build_serving_warehouse,
)
from showsift.sources.inputs import Sources
from showsift.sources.warehouse import Warehouse


def cosine_scores(
    spark: SparkSession, data_dir: str, show_id: int | None = None
) -> DataFrame:
    """Compute each model-eligible show's cosine similarity to ``show_id`` (default: the most-voted show)."""
    shows = features_from_sources(Sources(spark, data_dir))
    if show_id is None and (most_voted_show := similarity.most_voted(shows)):
        show_id = most_voted_show.show_id
    return similarity.score_similarity_to_show(shows, show_id)


def similar_shows(
    spark: SparkSession,
    data_dir: str,
    title: str | None = None,
    n: int = catalog.RESULT_LIMIT,
) -> DataFrame:
    """Recommend the titles most similar to ``title`` (default: the most-voted show's), using stored clusters."""
    return recommend.similar_shows(
        *_prepare_warehouse_and_title(spark, data_dir, title), n
    )


def title_page(
    spark: SparkSession, data_dir: str, title: str | None = None
) -> DataFrame:
    """Return the display cards for a title and its recommendations."""
    return recommend.title_page(*_prepare_warehouse_and_title(spark, data_dir, title))


def similar_shows_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write within-cluster recommendations for every show, using the production model."""
    shows = features_from_sources(Sources(spark, data_dir))
    model = TrainingSet.of(shows).fit()
    return recommend.store_recommendations(
        assign_clusters(model, shows), Warehouse.temporary(spark)
    )


def answer_title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for every similar-show request in the app's log, using the deterministic model."""
    sources = Sources(spark, data_dir)
    show_summaries = features.materialize_inputs(
        summaries.from_sources(sources, genres=True), "genres"
    )
    shows = features.build(show_summaries)
    clustered = assign_clusters(TrainingSet.of(shows).fit_repeatable(), shows)
    neighbour_lists = similarity.neighbour_lists(
        clustered, similarity.title_seeds(clustered, sources["app_requests"])
    )
    details = catalog.build_entries(show_summaries).select(
        "show_id", "genres", "vote_average"
    )
    return similarity.with_details(
        similarity.answer_requests(sources["app_requests"], neighbour_lists), details
    )


def similar_shows_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend shows for every title using standardized features, so decade and votes don't dominate genres."""
    model, shows = fit_deterministic_model(Sources(spark, data_dir))
    return similarity.explode_neighbours(
        similarity.scaled_neighbour_lists(shows, model), "title"
    )


def similar_shows_unclustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact nearest neighbours of every requested title, across all clusters."""
    sources = Sources(spark, data_dir)
    shows = features_from_sources(sources)
    seed_shows = similarity.title_seeds(shows, sources["app_requests"])
    return similarity.explode_neighbours(
        similarity.neighbour_lists(shows, seed_shows, within_cluster=False), "title"
    )


def approx_similar_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's nearest neighbours across all clusters, for catalogs too large to compare all pairs.

    Approximate results are acceptable, but the exact join already prunes nearly all pairs. Relaxing its
    bounds saves little work, and increasingly reduces recall as the catalog gets denser.
    """
    shows = features_from_sources(Sources(spark, data_dir))
    seed_shows = similarity.title_seeds(shows)
    neighbour_lists = similarity.neighbour_lists(
        shows, seed_shows, within_cluster=False
    )
    neighbours = similarity.explode_neighbours(neighbour_lists, "title", "seed_show_id")
    return neighbours.select(
        "title", "rank", "seed_show_id", "show_id", "name", "similarity"
    )


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-cluster recall of the exact nearest neighbours and genre overlap with the seed show."""
    sources = Sources(spark, data_dir)
    clustered = assign_clusters(*fit_deterministic_model(sources))
    return similarity.evaluate_quality(
        clustered, similarity.title_seeds(clustered, sources["app_requests"])
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each show is recommended across all titles, to identify hubs and never-recommended shows."""
    clustered = assign_clusters(*fit_deterministic_model(Sources(spark, data_dir)))
    return similarity.compute_coverage(
        clustered,
        similarity.neighbour_lists(clustered, similarity.title_seeds(clustered)),
    )


def _prepare_warehouse_and_title(
    spark: SparkSession, data_dir: str, title: str | None
) -> tuple[Warehouse, str | None]:
    """Build a serving warehouse and return it with ``title``, defaulting to the title of the most-voted show."""
    warehouse = build_serving_warehouse(Sources(spark, data_dir), DEFAULT_SEED)
    if title is None and (
        most_voted_show := similarity.most_voted(build.load_clusters(warehouse))
    ):
        title = most_voted_show.name
    return warehouse, title
