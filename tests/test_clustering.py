"""Clustering tests. Seeded runs have no fixed expected output, so they are checked against k-means quality criteria."""

import csv
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from showsift import concurrency
from showsift.jobs import experiments
from showsift.operators import kmeans
from showsift.operators.silhouette import GroupingScore, GroupScore
from showsift.plans import cluster_count, selection
from showsift.plans.clustering import ClusterModel, TrainingSet
from showsift.plans.features import (
    MODEL_NUMERIC_COLUMNS,
    SWEEP_NUMERIC_COLUMNS,
    Features,
)
from showsift.queries import clustering
from showsift.queries.common import features_from_sources
from showsift.sources.inputs import Sources
from showsift.sources.records import records_to_df
from tests import brute_force
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def features(spark, awkward_dir) -> Features:
    return features_from_sources(Sources(spark, awkward_dir))


@pytest.fixture(scope="module")
def vectors(features):
    """Return a function that builds standardized vectors for the given numeric columns, ordered by show ID."""
    rows = sorted(features.rows.collect())
    return lambda numeric_columns: brute_force.standardized(
        brute_force.to_feature_matrix(rows, numeric_columns)
    )


def get_labels(rows, column: str = "cluster_id") -> np.ndarray:
    return np.array([row[column] for row in sorted(rows, key=lambda row: row.show_id)])


def assert_good_clustering(
    vectors: np.ndarray, labels: np.ndarray, k: int = 15
) -> None:
    assert len(labels) == len(vectors) and set(labels) <= set(range(k))
    assert len(set(zip(map(tuple, vectors), labels))) == len(set(map(tuple, vectors)))
    assert brute_force.nearest_centroid_fraction(vectors, labels) >= 0.95
    baseline_cost = brute_force.cost(
        vectors, brute_force.deterministic_kmeans_labels(vectors, k)
    )
    assert brute_force.cost(vectors, labels) <= 1.5 * baseline_cost


def make_features(spark, *shows: tuple) -> Features:
    """Build features from ``(decade, genre_flags)`` pairs, holding all other features constant."""
    rows = [(i, 10, decade, 1, 1, flags) for i, (decade, flags) in enumerate(shows)]
    schema = "show_id bigint, vote_count int, decade int, serie_length int, popularity_cat int, genre_flags string"
    return Features(records_to_df(spark, rows, schema), ("A", "B"))


def test_production_clustering_meets_quality_criteria_and_preserves_features(
    spark, awkward_dir, features, vectors
):
    clustered_df = clustering.cluster_shows(spark, awkward_dir)
    assert_same_rows(clustered_df.drop("cluster_id"), features.rows)
    assert_same_rows(clustered_df, TrainingSet.of(features).fit().assign(features).rows)
    assert_good_clustering(
        vectors(MODEL_NUMERIC_COLUMNS), get_labels(clustered_df.collect())
    )


def test_seeded_centroids_are_independent_of_partitioning(spark, features):
    (baseline_model,) = TrainingSet.of(features).fit_seeded([(6, 1)])
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        (repartitioned_model,) = TrainingSet.of(
            features.with_rows(features.rows.repartition(7))
        ).fit_seeded([(6, 1)])
    assert np.array_equal(baseline_model.centres, repartitioned_model.centres)


def test_sweep_covers_grid_and_flags_best_run(spark, awkward_dir, vectors):
    runs = clustering.cluster_sweep(spark, awkward_dir).collect()
    points = vectors(SWEEP_NUMERIC_COLUMNS)
    assert [(run.k, run.seed) for run in runs] == [
        (k, seed) for k in (3, 5, 8, 10, 12, 15) for seed in (42, 123, 456)
    ]
    assert [run for run in runs if run.is_best] == [
        max(runs, key=lambda run: run.silhouette)
    ]
    for run in runs:
        assert (run.nb_series, run.nb_features) == points.shape
        assert (
            1
            <= run.min_cluster_size
            <= run.max_cluster_size
            <= run.nb_series
            <= run.k * run.max_cluster_size
        )
        assert run.cout <= 1.5 * brute_force.cost(
            points, brute_force.deterministic_kmeans_labels(points, run.k)
        )


def test_sweep_log_matches_stored_clusters(features, vectors, warehouse):
    _, best_run = experiments.sweep(
        features, warehouse, ks=[3, 8], seeds=[1, 2], min_cluster_size=2
    )
    labels = get_labels(experiments.store_run(features, warehouse, best_run).collect())
    (log_path,) = Path(warehouse.path(experiments.SWEEP_LOG)).glob("*.csv")
    log = list(csv.DictReader(log_path.read_text("utf-8").splitlines()))
    (best_entry,) = [run for run in log if run["is_best"] == "true"]
    assert (
        len(log) == 4
        and next(iter(best_entry)) == "date"
        and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", best_entry["date"])
    )
    assert float(best_entry["cout"]) == pytest.approx(
        brute_force.cost(vectors(SWEEP_NUMERIC_COLUMNS), labels), abs=0.005
    )
    silhouette = brute_force.silhouette(vectors(SWEEP_NUMERIC_COLUMNS), labels)
    assert float(best_entry["silhouette"]) == pytest.approx(silhouette, abs=5e-5)
    assert int(best_entry["min_cluster_size"]) == min(Counter(labels).values())


def test_best_model_silhouette_matches_brute_force(spark, awkward_dir, vectors):
    rows = clustering.best_cluster_model(spark, awkward_dir).collect()
    ((k, _, silhouette),) = {row[2:] for row in rows}
    assert_good_clustering(vectors(SWEEP_NUMERIC_COLUMNS), get_labels(rows), k)
    assert silhouette == pytest.approx(
        brute_force.silhouette(vectors(SWEEP_NUMERIC_COLUMNS), get_labels(rows)),
        abs=5e-5,
    )


def test_best_run_selection_rules():
    def make_run(k: int, silhouette: float | None, min_size: int) -> selection.SweepRun:
        score = GroupingScore(
            {0: GroupScore(min_size, 0.0, None)}, GroupScore(100, 0.0, silhouette), None
        )
        return selection.SweepRun(k, 0, None, score, datetime(2025, 1, 1))

    runs = [
        make_run(2, None, 100),
        make_run(9, -0.30001, 5),
        make_run(8, -0.30004, 5),
        make_run(3, 0.9, 1),
    ]
    assert selection.best_run(runs).k == 3
    assert selection.best_run(runs, min_cluster_size=2).k == 8
    assert selection.best_run(runs, min_cluster_size=500).k == 3


def test_feature_set_metrics_match_brute_force(spark, awkward_dir, vectors):
    comparison_rows = clustering.feature_set_comparison(spark, awkward_dir).collect()
    for name, numeric_columns in selection.FEATURE_SETS.items():
        rows, points = [
            row for row in comparison_rows if row.feature_set == name
        ], vectors(numeric_columns)
        labels, (metrics,) = get_labels(rows), {row[3:] for row in rows}
        assert_good_clustering(points, labels)
        expected = (
            points.shape[1],
            brute_force.cost(points, labels),
            brute_force.silhouette(points, labels),
        )
        assert metrics == pytest.approx(expected)


def test_stability_matches_cluster_overlap_across_seeds(spark, awkward_dir, vectors):
    rows = clustering.cluster_seed_stability(spark, awkward_dir).collect()
    overlap_counts = Counter(row[1:4] for row in rows)
    last_seed_sizes = Counter(row.cluster_456 for row in rows)
    assert all(
        row.stability == overlap_counts[row[1:4]] / last_seed_sizes[row.cluster_456]
        for row in rows
    )
    for seed in (42, 123, 456):
        assert_good_clustering(
            vectors(MODEL_NUMERIC_COLUMNS), get_labels(rows, f"cluster_{seed}")
        )


def test_chooses_highest_scoring_cluster_count(spark, awkward_dir):
    rows = sorted(clustering.choose_cluster_count(spark, awkward_dir).collect())
    assert [row.k for row in rows] == [5, 10, 15]
    assert [row for row in rows if row.is_chosen] == [
        max(rows, key=lambda row: row.score)
    ]
    assert all(
        0 < row.pair_share <= 1
        and 0 < row.balance <= 1
        and 0 < row.explained_share <= 1
        for row in rows
    )
    assert all(
        row.score == row.explained_share + row.silhouette + row.balance for row in rows
    )


def test_choose_k_selects_over_100_clusters_for_large_catalog(spark):
    small_set = TrainingSet.of(
        make_features(spark, *[(decade, "10") for decade in range(240)])
    )
    points_df = small_set.points.withColumns(
        {"weight": F.lit(10**7), "candidates": F.lit(10**6)}
    )
    large_set = TrainingSet(
        small_set.vocabulary, points_df, *small_set.space.standardized(points_df)
    )
    rows = sorted(cluster_count.choose_k(large_set).collect())
    assert [row.k for row in rows] == [5, 10, 15, 30, 60, 120, 240]
    assert (rows[-1].is_chosen, rows[-1].pairs_per_show, rows[-1].score) == (
        True,
        10**6,
        pytest.approx(0, abs=1e-6),
    )


def test_large_k_fit_matches_mllib_without_a_task_per_centroid(spark, monkeypatch):
    decades = np.random.default_rng(0).integers(0, 500, 3000).tolist()
    training_set = TrainingSet.of(
        make_features(spark, *zip(decades, ["01", "10", "11"] * 1000))
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "many centres")
    try:
        model = training_set.fit(450, seed=1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many centres"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 0 < sum(stage.numTasks for stage in stages if stage) < 100
    monkeypatch.setattr(kmeans, "_MANY_CENTRE_PAIRS", np.inf)
    assert model.centres == pytest.approx(
        training_set.fit(450, seed=1).centres, abs=1e-12
    )


def test_each_run_is_timestamped_when_its_fit_completes(spark, monkeypatch):
    monkeypatch.setattr(concurrency, "MAX_CONCURRENT_ACTIONS", 1)
    training_set = TrainingSet.of(
        make_features(spark, *[(decade, "10") for decade in range(9)])
    )
    with mock.patch.object(
        KMeans, "fit", autospec=True, side_effect=KMeans.fit
    ) as mock_fit:
        runs = selection.sweep(
            training_set,
            [2, 3, 4],
            [1],
            clock=lambda: datetime(2025, 1, mock_fit.call_count),
        )
    assert [run.finished_at.day for run in runs] == [1, 2, 3]


def test_choose_k_recovers_synthetic_cluster_count(spark):
    shows = [
        (decade, flags) for flags in ("00", "01", "10", "11") for decade in [2000] * 20
    ]
    rows = (
        cluster_count.choose_k(TrainingSet.of(make_features(spark, *shows)), [2, 3, 4])
        .filter("is_chosen")
        .collect()
    )
    assert [(row.k, row.silhouette, row.balance, row.pair_share) for row in rows] == [
        (4, 1.0, 1.0, 0.25)
    ]


def test_scaling_uses_sample_stddev_and_zeroes_constant_features(spark):
    training_set = TrainingSet.of(
        make_features(spark, (1990, "10"), (2000, "10"), (2010, "10"))
    )
    expected = [[-1, 0, 0, 0, 0], [0, 0, 0, 0, 0], [1, 0, 0, 0, 0]]
    assert (
        sorted(training_set.space.matrix(training_set.points.toArrow()).tolist())
        == expected
    )
    assert (
        sorted(
            row[0]
            for row in training_set.points.select(training_set.space.vector()).collect()
        )
        == expected
    )


def test_single_distinct_vector_has_no_silhouette(spark):
    training_set = TrainingSet.of(make_features(spark, *[(2000, "10")] * 3))
    (run,) = selection.sweep(training_set, [15], [1])
    assert run.score.overall == GroupScore(3, 0.0, None)


def test_cost_to_centroids_offset_from_cluster_means(spark):
    training_set = TrainingSet.of(
        make_features(spark, (1990, "10"), (2000, "10"), (2010, "10"))
    )
    offset_model = replace(
        training_set.fit_repeatable(1), centres=np.array([[1.0, 0, 0, 0, 0]])
    )
    (score,) = training_set.score([offset_model])
    assert (score.overall.cost, score.cost_to(offset_model.centres)) == (2, 5)


def test_model_round_trips_and_rejects_mismatched_vocabulary(spark, warehouse):
    show_features = make_features(spark, (1990, "10"), (2000, "01"), (2010, "11"))
    model = TrainingSet.of(show_features).fit_repeatable(2)
    loaded_model = ClusterModel.from_table(
        warehouse.store("model", model.to_table(spark))
    )
    assert loaded_model.space == model.space and np.array_equal(
        loaded_model.centres, model.centres
    )
    with pytest.raises(ValueError, match="vocabulary"):
        loaded_model.assign(Features(show_features.rows, ("B", "C")))
