"""Choose the number of clusters for the production model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.operators.kmeans import cluster_sums
from showsift.plans.clustering import DEFAULT_K, DEFAULT_SEED, TrainingSet
from showsift.plans.selection import SweepRun, sweep
from showsift.sources.records import records_to_df

# Values of k that are always evaluated.
SMALL_KS = (5, 10, DEFAULT_K)

# Recommendation cost is negligible up to this many candidates in a show's cluster.
CHEAP_PAIRS_PER_SHOW = 1_000

_COLUMNS = """k int, cost double, explained_share double, silhouette double, min_cluster_size bigint,
    max_cluster_size bigint, balance double, pair_share double, pairs_per_show double,
    score double, is_chosen boolean"""


class _CandidateMetrics(NamedTuple):
    k: int
    cost: float
    explained_share: float
    silhouette: float | None
    min_cluster_size: int
    max_cluster_size: int
    balance: float
    pair_share: float
    pairs_per_show: float

    @property
    def score(self) -> float:
        pair_penalty = math.log10(max(self.pairs_per_show / CHEAP_PAIRS_PER_SHOW, 1))
        return (
            self.explained_share + (self.silhouette or 0) + self.balance - pair_penalty
        )


def candidate_ks(training: TrainingSet) -> list[int]:
    """Return ``SMALL_KS``, extended by doubling k up to the rule-of-thumb value ``sqrt(show_count / 2)``.

    There is no fixed cap, but doubling stops once k reaches the number of distinct vectors, as more
    clusters would have no effect.
    """
    k_values = list(SMALL_KS)
    while (
        2 * k_values[-1] <= math.sqrt(training.show_count / 2)
        and k_values[-1] < training.point_count
    ):
        k_values.append(2 * k_values[-1])
    return k_values


def choose_k(
    training: TrainingSet,
    k_values: Sequence[int] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit each of ``k_values`` (default: ``candidate_ks``) and flag the best as ``is_chosen``; ties go to the lowest k.

    Each k is scored independently. Its ``score`` sums three terms of at most 1 each: ``explained_share`` of
    the variance (1 at a ``cost`` of 0), ``silhouette`` and ``balance`` (1 for equal-sized clusters). It is
    penalized by 1 for each factor of ten by which ``pairs_per_show``, the mean number of candidates compared
    with a show, exceeds ``CHEAP_PAIRS_PER_SHOW``. ``pair_share`` is that number as a fraction of all candidates.
    """
    spark = training.points.sparkSession
    if not training.show_count:
        return records_to_df(spark, [], _COLUMNS)
    results = [
        _evaluate_run(training, run)
        for run in sweep(training, sorted(k_values or candidate_ks(training)), [seed])
    ]
    best = max(results, key=lambda metrics: metrics.score)
    return records_to_df(
        spark,
        [(*metrics, metrics.score, metrics is best) for metrics in results],
        _COLUMNS,
    )


def _evaluate_run(training: TrainingSet, run: SweepRun) -> _CandidateMetrics:
    score = run.score
    sizes = np.array([group.size for group in score.groups.values()], float)
    candidate_weighted_points = training.points.withColumn(
        "weight", F.col("candidates")
    )
    candidate_counts = cluster_sums(
        candidate_weighted_points, training.space, run.model.centres
    )[0][list(score.groups)]
    pairs_per_show = sizes @ candidate_counts / sizes.sum()
    # Every non-constant feature has unit variance after standardization.
    total_sum_of_squares = (training.show_count - 1) * np.count_nonzero(
        training.space.deviations
    )
    return _CandidateMetrics(
        k=run.k,
        cost=score.overall.cost,
        explained_share=1 - score.overall.cost / max(total_sum_of_squares, 1),
        silhouette=score.overall.silhouette,
        min_cluster_size=score.min_size,
        max_cluster_size=score.max_size,
        balance=sizes.mean() ** 2 / np.square(sizes).mean(),
        pair_share=pairs_per_show / max(candidate_counts.sum(), 1),
        pairs_per_show=pairs_per_show,
    )
