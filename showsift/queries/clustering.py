"""Queries for feature engineering, clustering and model selection metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showsift.jobs import build, experiments
from showsift.plans import (
    cluster_count,
    cluster_reports,
    features,
    selection,
    summaries,
)
from showsift.plans.clustering import TrainingSet
from showsift.queries.common import (
    build_clean_warehouse,
    features_from_sources,
    fit_deterministic_model,
)
from showsift.sources.inputs import Sources
from showsift.sources.warehouse import Warehouse


def show_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of every model-eligible show and return them with genres encoded as flags."""
    warehouse = Warehouse.temporary(spark)
    build.build_features(
        summaries.from_sources(Sources(spark, data_dir), genres=True), warehouse
    )
    return features.Features.from_genre_columns(warehouse[build.FEATURES].read()).rows


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each model feature."""
    return cluster_reports.scaling_stats(
        TrainingSet.of(features_from_sources(Sources(spark, data_dir)))
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and standardized feature values, one row per show and feature."""
    return cluster_reports.scaled_values(
        features_from_sources(Sources(spark, data_dir))
    )


def cluster_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored ``shows_clean`` with the production k and seed, and return ``shows_clustered``."""
    warehouse = build_clean_warehouse(spark, data_dir)
    build.cluster(warehouse)
    return build.load_clusters(warehouse).rows


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per k and seed on the stored ``shows_clean``, write the run log, and flag the best run."""
    warehouse = build_clean_warehouse(spark, data_dir)
    run_log, _ = experiments.sweep(build.load_features(warehouse), warehouse)
    return run_log.drop("date")


def best_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster assignments of the best sweep run that has no singleton cluster."""
    shows = features_from_sources(Sources(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    _, best_run = experiments.sweep(shows, warehouse, min_cluster_size=2)
    return experiments.store_run(shows, warehouse, best_run)


def repeatable_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments from fixed initial centroids, reproducible across machines."""
    model, shows = fit_deterministic_model(Sources(spark, data_dir))
    return model.place(shows, "show_id")


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, cost and silhouette score for the deterministic model, per cluster and overall."""
    training_set = TrainingSet.of(features_from_sources(Sources(spark, data_dir)))
    return cluster_reports.quality(
        spark, training_set.score([training_set.fit_repeatable()])[0]
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deterministic model's per-cluster feature means with the overall means."""
    training_set = TrainingSet.of(features_from_sources(Sources(spark, data_dir)))
    return cluster_reports.profiles(training_set, training_set.fit_repeatable())


def label_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for grouping by type, status and decade, as a baseline for learned clusters."""
    labelled_shows = summaries.from_sources(
        Sources(spark, data_dir), genres=True, kinds=True
    )
    label_columns = ["type_name", "status_name"]
    shows = features.build(
        features.materialize_inputs(labelled_shows, *label_columns), *label_columns
    )
    return cluster_reports.label_silhouettes(shows, [*label_columns, "decade"])


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's cluster under the sweep, production and extended feature sets."""
    return selection.compare_feature_sets(
        features_from_sources(Sources(spark, data_dir))
    )


def cluster_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each show's cluster co-membership across random seeds."""
    return selection.seed_stability(features_from_sources(Sources(spark, data_dir)))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the production k by cost, silhouette score, cluster balance and recommendation workload."""
    return cluster_count.choose_k(
        TrainingSet.of(features_from_sources(Sources(spark, data_dir)))
    )
