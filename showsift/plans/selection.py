"""Clustering model selection: hyperparameter sweeps over k and seed, seed stability and feature set comparison."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showsift.concurrency import run_concurrently
from showsift.operators.reshape import union_with_label
from showsift.operators.silhouette import GroupingScore
from showsift.plans.clustering import DEFAULT_K, DEFAULT_SEED, ClusterModel, TrainingSet
from showsift.plans.features import (
    MODEL_NUMERIC_COLUMNS,
    SWEEP_NUMERIC_COLUMNS,
    WIDE_NUMERIC_COLUMNS,
    Features,
)
from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize

# Default parameter grid for a sweep.
SWEEP_KS = (3, 5, 8, 10, 12, 15)
SWEEP_SEEDS = (42, 123, 456)

FEATURE_SETS = {
    "sweep": SWEEP_NUMERIC_COLUMNS,
    "production": MODEL_NUMERIC_COLUMNS,
    "wide": WIDE_NUMERIC_COLUMNS,
}

_MAX_BROADCAST_COMBINATIONS = 1_000_000


@dataclass(frozen=True)
class SweepRun:
    """The fitted model and score for one (k, seed) pair in a sweep."""

    k: int
    seed: int
    model: ClusterModel
    score: GroupingScore
    finished_at: datetime

    @property
    def silhouette(self) -> float | None:
        """The silhouette score, rounded for logging and comparison."""
        unrounded = self.score.overall.silhouette
        return None if unrounded is None else round(unrounded, 4)


def sweep(
    training_set: TrainingSet,
    ks: Sequence[int] = SWEEP_KS,
    seeds: Sequence[int] = SWEEP_SEEDS,
    clock: Callable[[], datetime] = datetime.now,
) -> list[SweepRun]:
    """Fit and score a model for every k and seed. Each run is timestamped when its own fit finishes."""
    trials = list(product(ks, seeds))
    finish_times = {}
    models = training_set.fit_seeded(
        trials, on_fitted=lambda trial: finish_times.update({trial: clock()})
    )
    scores = training_set.score(models)
    return [
        SweepRun(*trial, model, score, finish_times[trial])
        for trial, model, score in zip(trials, models, scores)
    ]


def best_run(runs: Sequence[SweepRun], min_cluster_size: int = 1) -> SweepRun:
    """Return the run with the highest silhouette score, breaking ties by lowest k, then lowest seed.

    Isolating a few outliers inflates the silhouette score, so runs with a cluster smaller than
    ``min_cluster_size`` are excluded, unless that would exclude every run.
    """
    eligible_runs = [
        run for run in runs if (run.score.min_size or 0) >= min_cluster_size
    ]
    return min(
        eligible_runs or runs,
        key=lambda run: (
            run.silhouette is None,
            -(run.silhouette or 0),
            run.k,
            run.seed,
        ),
    )


def run_log(
    spark: SparkSession, runs: Sequence[SweepRun], selected_run: SweepRun
) -> DataFrame:
    """Build a log with one row per run. ``cout`` is the clustering cost and ``nb_series`` is the number of shows."""
    records = [
        (
            f"{run.finished_at:%Y-%m-%d %H:%M}",
            run.k,
            run.seed,
            round(run.score.cost_to(run.model.centres), 2),
            run.silhouette,
            run.score.overall.size,
            run.model.centres.shape[1],
            run.score.min_size,
            run.score.max_size,
            run is selected_run,
        )
        for run in runs
    ]
    schema = """date string, k int, seed int, cout double, silhouette double, nb_series bigint, nb_features int,
        min_cluster_size bigint, max_cluster_size bigint, is_best boolean"""
    return records_to_df(spark, records, schema)


def compare_feature_sets(
    features: Features,
    feature_sets: Mapping[str, tuple[str, ...]] = FEATURE_SETS,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each show's cluster assignment per feature set, with that model's cost and silhouette score."""

    def fit_and_assign(numeric_columns: tuple[str, ...]) -> DataFrame:
        (run,) = sweep(TrainingSet.of(features, numeric_columns), [k], [seed])
        return run.model.assign(features).rows.select(
            "show_id",
            "cluster_id",
            F.lit(len(features.names(numeric_columns))).alias("nb_features"),
            F.lit(run.score.overall.cost).alias("cost"),
            F.lit(run.score.overall.silhouette).cast("double").alias("silhouette"),
        )

    results = run_concurrently(
        features.rows.sparkSession,
        [
            partial(fit_and_assign, numeric_columns)
            for numeric_columns in feature_sets.values()
        ],
    )
    return union_with_label(dict(zip(feature_sets, results)), "feature_set")


def seed_stability(
    features: Features, k: int = DEFAULT_K, seeds: Sequence[int] = SWEEP_SEEDS
) -> DataFrame:
    """Return each show's cluster assignment for every seed, and its ``stability``.

    Stability is the fraction of shows in its cluster under the last seed that share its cluster under every seed.
    It depends only on the combination of assignments, and there are at most ``k ** len(seeds)`` combinations.
    """
    models = TrainingSet.of(features).fit_seeded([(k, seed) for seed in seeds])
    columns = [f"cluster_{seed}" for seed in seeds]
    labels = [
        model.nearest(features)["cluster_id"].alias(column)
        for model, column in zip(models, columns)
    ]
    assignments = materialize(features.rows.select("show_id", *labels))
    stability = F.col("count") / F.sum("count").over(Window.partitionBy(columns[-1]))
    combinations = (
        assignments.groupBy(*columns)
        .count()
        .select(*columns, stability.alias("stability"))
    )
    if k ** len(seeds) <= _MAX_BROADCAST_COMBINATIONS:
        combinations = F.broadcast(combinations)
    return assignments.join(combinations, columns).select(
        "show_id", *columns, "stability"
    )
