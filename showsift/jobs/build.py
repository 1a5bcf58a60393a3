"""Full build: create ``shows_clean`` from the sources, then derive ``shows_clustered`` and ``search_catalog``.

Each stage reads only committed tables and overwrites its output, so it can be run independently and rerun safely.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.concurrency import run_concurrently
from showsift.jobs import merge
from showsift.operators.statistics import null_counts
from showsift.plans import (
    catalog,
    cleaning,
    cluster_reports,
    features,
    profiling,
    summaries,
)
from showsift.plans.clustering import DEFAULT_K, DEFAULT_SEED, ClusterModel, TrainingSet
from showsift.plans.features import Features
from showsift.sources.inputs import Sources
from showsift.sources.scratch import materialize
from showsift.sources.tables import Layout
from showsift.sources.warehouse import Warehouse

CLEAN = "shows_clean"
FEATURES = "show_features"
CLUSTERED = "shows_clustered"
MODELS = "cluster_models"
CATALOG = "search_catalog"
REJECTED_SHOWS = "quarantine/shows"

# Layouts match the lookup keys: titles by name, recommendation candidates by cluster, and their details by id.
CLUSTERED_LAYOUT = Layout(partition_by=["cluster_id"], sort_by=["name"])
CATALOG_LAYOUT = Layout(sort_by=["show_id"])

Reports = dict[str, DataFrame]


def rebuild_all(
    sources: Sources,
    warehouse: Warehouse,
    k: int = DEFAULT_K,
    seed: int | None = DEFAULT_SEED,
) -> None:
    """Run all three stages, summarizing ``shows_clean`` once for both the clustering and catalog stages."""
    summarized = materialize(summaries.from_clean(clean(sources, warehouse)))
    stages = [
        partial(cluster, warehouse, k, seed, summarized),
        partial(build_catalog, warehouse, summarized),
    ]
    run_concurrently(warehouse.spark, stages)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the rows, shows, titles and votes in each of the three output tables."""
    tables = {name: warehouse[name].read() for name in (CLEAN, CLUSTERED, CATALOG)}
    return profiling.table_sizes(tables)


def clean(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Validate and clean the nine sources and write ``shows_clean``, discarding previously merged changes."""
    _, clean_df = run_concurrently(
        sources.spark, [sources.check, partial(cleaning.clean_rows, sources)]
    )
    merge.reset_current_tables(sources, warehouse)
    return warehouse.store(CLEAN, clean_df)


def quarantine_shows(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Write the raw show rows rejected during cleaning, each with its rejection reason."""
    return warehouse.store(
        REJECTED_SHOWS,
        cleaning.get_rejected_rows(sources["shows"], sources["air_dates"]),
    )


def profile(sources: Sources, warehouse: Warehouse) -> Reports:
    """Write profiling reports for the raw shows and ``shows_clean``."""
    clean_df = warehouse[CLEAN].read()
    weighted_df = clean_df.withColumn("row_count", F.lit(1))
    distributions = profiling.distributions(weighted_df, ["genre_name", "status_name"])
    reports = {
        "null_counts": null_counts(sources["shows"]),
        "deduplication": profiling.deduplication_counts(sources["shows"]),
        "numeric_summary": profiling.numeric_summary(
            weighted_df, summaries.from_clean(clean_df)
        ),
        "most_popular": profiling.most_popular(weighted_df),
        "genre_distribution": distributions["genre_name"],
        "status_distribution": distributions["status_name"],
        "decade_distribution": distributions["decade"],
    }
    return write_reports(warehouse, reports)


def build_features(summarized: DataFrame, warehouse: Warehouse) -> Reports:
    """Write ``show_features`` with one column per genre, and report how many shows are eligible for the model."""
    shows_df = features.materialize_inputs(summarized)
    warehouse[FEATURES].write(features.build(shows_df).with_genre_columns())
    return write_reports(
        warehouse, {"eligibility": profiling.eligibility_counts(shows_df)}
    )


def cluster(
    warehouse: Warehouse,
    k: int = DEFAULT_K,
    seed: int | None = DEFAULT_SEED,
    summarized: DataFrame | None = None,
) -> Reports:
    """Cluster ``shows_clean`` and write ``shows_clustered``, the model and their reports.

    If ``seed`` is None, centroids are initialized deterministically from the most frequent vectors.
    Pass ``summarized`` to reuse an existing summary of ``shows_clean``.
    """
    if summarized is None:
        summarized = features.materialize_inputs(
            summaries.from_clean(warehouse[CLEAN].read())
        )
    shows = features.build(summarized)
    training_set = TrainingSet.of(shows)
    model = training_set.fit(k, seed)

    def write_cluster_reports() -> Reports:
        reports = {
            "eligibility": profiling.eligibility_counts(summarized),
            "model_features": cluster_reports.scaling_stats(training_set),
            "cluster_quality": cluster_reports.quality(
                warehouse.spark, training_set.score([model])[0]
            ),
        }
        return write_reports(warehouse, reports)

    return run_concurrently(
        warehouse.spark,
        [write_cluster_reports, partial(store_clusters, warehouse, model, shows)],
    )[0]


def build_catalog(
    warehouse: Warehouse, summarized: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``shows_clean`` into ``search_catalog``, reusing ``summarized`` if provided."""
    catalog_df = (
        catalog.build_from_clean_rows(warehouse[CLEAN].read())
        if summarized is None
        else catalog.build_stored_entries(summarized)
    )
    return warehouse.store(CATALOG, catalog_df, CATALOG_LAYOUT)


def store_clusters(
    warehouse: Warehouse,
    model: ClusterModel,
    shows: Features,
    *,
    beside_old: bool = False,
) -> None:
    """Save the model and write the shows with their cluster assignments.

    The model is written to a unique directory referenced only by the committed ``shows_clustered``, so one commit
    switches both atomically. ``beside_old`` keeps the previous model and table readable until that commit.
    """
    model_table = f"{MODELS}/{uuid.uuid4().hex}"
    clustered_table = warehouse[CLUSTERED]
    warehouse[model_table].write(model.to_table(warehouse.spark))
    write_fn = clustered_table.supersede if beside_old else clustered_table.write
    # Rebalance to avoid one small file per task in every cluster partition. Large clusters are still split.
    rebalanced_df = model.assign(shows).rows.hint("rebalance", "cluster_id")
    write_fn(
        shows.with_rows(rebalanced_df).with_genre_columns(),
        CLUSTERED_LAYOUT,
        {"model": model_table},
    )


def load_features(warehouse: Warehouse) -> Features:
    return features.build(
        features.materialize_inputs(summaries.from_clean(warehouse[CLEAN].read()))
    )


def load_clusters(warehouse: Warehouse) -> Features:
    return Features.from_genre_columns(warehouse[CLUSTERED].read())


def load_model(warehouse: Warehouse) -> ClusterModel:
    """Load the model that produced the current ``shows_clustered`` table."""
    warehouse[CLUSTERED].require()
    return ClusterModel.from_table(
        warehouse[warehouse[CLUSTERED].notes()["model"]].read()
    )


def write_reports(warehouse: Warehouse, reports: Mapping[str, DataFrame]) -> Reports:
    """Write small reports under ``reports/``, one file each."""
    written_dfs = warehouse.store_all(
        {f"reports/{name}": df.repartition(1) for name, df in reports.items()}
    )
    return dict(zip(reports, written_dfs))
