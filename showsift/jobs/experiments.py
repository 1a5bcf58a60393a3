"""Hyperparameter sweep job that logs every run and saves the selected run's cluster assignments."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.plans import selection
from showsift.plans.clustering import TrainingSet
from showsift.plans.features import SWEEP_NUMERIC_COLUMNS, Features
from showsift.sources.csv_files import write_csv
from showsift.sources.warehouse import Warehouse

SWEEP_LOG = "sweep_log.csv"
BEST_CLUSTERS = "best_run_clusters"

_log = logging.getLogger(__name__)


def sweep(
    shows: Features,
    warehouse: Warehouse,
    ks: Sequence[int] = selection.SWEEP_KS,
    seeds: Sequence[int] = selection.SWEEP_SEEDS,
    min_cluster_size: int = 1,
) -> tuple[DataFrame, selection.SweepRun]:
    """Fit a model for every k and seed, write the run log as one CSV file, and return the log and the best run."""
    runs = selection.sweep(TrainingSet.of(shows, SWEEP_NUMERIC_COLUMNS), ks, seeds)
    best_run = selection.best_run(runs, min_cluster_size)
    run_log_df = selection.run_log(warehouse.spark, runs, best_run)
    write_csv(run_log_df.coalesce(1), warehouse.path(SWEEP_LOG))
    _log.info(
        "best run: k=%d, seed=%d, silhouette=%s",
        best_run.k,
        best_run.seed,
        best_run.silhouette,
    )
    return run_log_df, best_run


def store_run(
    shows: Features, warehouse: Warehouse, run: selection.SweepRun
) -> DataFrame:
    """Write a run's cluster assignments along with its k, seed and silhouette score."""
    run_columns = {
        "k": F.lit(run.k),
        "seed": F.lit(run.seed),
        "silhouette": F.lit(run.silhouette).cast("double"),
    }
    assignments_df = run.model.assign(shows).rows.select("show_id", "cluster_id")
    return warehouse.store(BEST_CLUSTERS, assignments_df.withColumns(run_columns))
