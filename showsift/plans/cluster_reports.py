"""Model diagnostics: feature scaling, cluster quality metrics and cluster profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.errors import SourceError
from showsift.operators.silhouette import (
    GroupingScore,
    group_by_column,
    score_groupings,
)
from showsift.plans.clustering import ClusterModel, TrainingSet
from showsift.plans.features import MODEL_NUMERIC_COLUMNS, Features, feature_names
from showsift.sources.records import records_to_df

# Sentinel ``cluster_id`` for the summary row across all clusters.
ALL_CLUSTERS = -1

MAX_LABEL_COMBINATIONS = 100_000


def scaling_stats(training: TrainingSet) -> DataFrame:
    """Return the mean and sample standard deviation of each model feature."""
    space = training.space
    stats = zip(
        feature_names(space.numbers, training.vocabulary), space.means, space.deviations
    )
    records = [
        (feature, training.show_count, mean, stddev)
        for feature, mean, stddev in stats
        if training.show_count
    ]
    schema = "feature string, show_count bigint, mean double, stddev double"
    return records_to_df(training.points.sparkSession, records, schema)


def scaled_values(features: Features) -> DataFrame:
    """Return raw and standardized model feature values, one row per show and feature."""
    space = TrainingSet.of(features).space
    return features.rows.select(
        "show_id", F.posexplode(space.raw_vector()).alias("axis", "raw_value")
    ).select(
        "show_id",
        F.get(F.lit(features.names(MODEL_NUMERIC_COLUMNS)), "axis").alias("feature"),
        "raw_value",
        space.scale(F.col("raw_value"), F.col("axis")).alias("scaled_value"),
    )


def quality(spark: SparkSession, score: GroupingScore) -> DataFrame:
    """Return size, cost and silhouette, both overall and per cluster."""
    records = [
        (cluster_id, *astuple(group))
        for cluster_id, group in ({ALL_CLUSTERS: score.overall} | score.groups).items()
    ]
    return records_to_df(
        spark,
        records,
        "cluster_id int, show_count bigint, cost double, silhouette double",
    )


def label_silhouettes(features: Features, labels: Sequence[str]) -> DataFrame:
    """Score each column in ``labels`` as if it were a cluster assignment. Nulls form their own group."""
    training = TrainingSet.of(features, labels=labels)
    label_combinations = (
        training.points.select(*labels).distinct().take(MAX_LABEL_COMBINATIONS + 1)
    )
    if len(label_combinations) > MAX_LABEL_COMBINATIONS:
        raise SourceError(f"{list(labels)} have too many values to be labels")
    groupings = [
        group_by_column(label, list({row[label] for row in label_combinations}))
        for label in labels
    ]
    records = [
        (
            label,
            len(score.groups),
            score.min_size,
            score.max_size,
            score.overall.cost,
            score.overall.silhouette,
        )
        for label, score in zip(
            labels, score_groupings(training.points, training.space, groupings)
        )
    ]
    schema = "grouped_by string, group_count int, min_size bigint, max_size bigint, cost double, silhouette double"
    return records_to_df(features.rows.sparkSession, records, schema)


def profiles(training: TrainingSet, model: ClusterModel) -> DataFrame:
    """Return the per-cluster mean of each unscaled feature and its ``lift`` over the overall mean."""
    points = model.assign(Features(training.points, training.vocabulary)).rows
    feature_values = F.arrays_zip(F.lit(model.feature_names), model.space.raw_vector())
    return (
        points.select(
            "cluster_id", "weight", F.inline(feature_values).alias("feature", "value")
        )
        .groupBy("cluster_id", "feature")
        .agg(
            F.expr("sum(weight) AS show_count"), F.expr("sum(weight * value) AS total")
        )
        .selectExpr(
            "cluster_id",
            "feature",
            "show_count",
            "total / show_count AS cluster_mean",
            "sum(total) OVER (PARTITION BY feature) / sum(show_count) OVER (PARTITION BY feature) AS overall_mean",
        )
        .withColumn("lift", F.try_divide("cluster_mean", "overall_mean"))
    )
