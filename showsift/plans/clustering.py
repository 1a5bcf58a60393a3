"""Cluster similar shows with k-means.

The model features are a decade, two low-cardinality buckets and genre flags, so even a large catalog has
few distinct vectors. Models are fitted on those vectors, weighted by show count: after one aggregation,
the cost of an iteration is independent of the number of shows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showsift.operators import kmeans
from showsift.operators.silhouette import (
    GroupingScore,
    group_by_centres,
    score_groupings,
)
from showsift.operators.space import VectorSpace
from showsift.plans.catalog import MIN_VOTES
from showsift.plans.features import MODEL_NUMERIC_COLUMNS, Features, feature_names
from showsift.sources.records import records_to_df
from showsift.sources.scratch import materialize

DEFAULT_K, DEFAULT_SEED = 15, 456

_POINTS_PER_PARTITION = 20_000
_MAX_PARTITIONS = 10_000

_MODEL_COLUMNS = """vocabulary array<string>, numbers array<string>, show_count bigint,
    means array<double>, deviations array<double>, centres array<array<double>>"""


@dataclass(frozen=True)
class ClusterModel:
    """A fitted model: the feature encoding, scaling and centres needed to assign a show to a cluster."""

    vocabulary: tuple[str, ...]
    space: VectorSpace
    show_count: int
    centres: np.ndarray

    @property
    def feature_names(self) -> list[str]:
        return feature_names(self.space.numbers, self.vocabulary)

    def nearest(self, features: Features) -> Column:
        """Return a struct of the nearest centre's ``cluster_id`` and the show's ``squared_distance`` to it."""
        if features.vocabulary != self.vocabulary:
            raise ValueError("the features must be encoded with the model's vocabulary")
        return kmeans.nearest_centre(self.space, self.centres)

    def assign(self, features: Features) -> Features:
        """Add ``cluster_id`` to the features without a shuffle."""
        return features.with_rows(
            features.rows.withColumn("cluster_id", self.nearest(features)["cluster_id"])
        )

    def place(self, features: Features, *keep: str) -> DataFrame:
        """Return the ``keep`` columns, ``cluster_id`` and ``squared_distance`` for each show."""
        return features.rows.select(
            *keep, self.nearest(features).alias("nearest")
        ).select(*keep, "nearest.*")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for storage as a table."""
        space = self.space
        row = (
            self.vocabulary,
            space.numbers,
            self.show_count,
            space.means,
            space.deviations,
            self.centres.tolist(),
        )
        return records_to_df(spark, [row], _MODEL_COLUMNS)

    @classmethod
    def from_table(cls, df: DataFrame) -> ClusterModel:
        row = df.first()
        space = VectorSpace(
            tuple(row.numbers),
            len(row.vocabulary),
            tuple(row.means),
            tuple(row.deviations),
        )
        return cls(
            tuple(row.vocabulary),
            space,
            row.show_count,
            np.array(row.centres).reshape(-1, space.width),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Distinct feature vectors and their scaling parameters.

    Each row of ``points`` holds a vector's show count (``weight``), the number of those shows that
    can be recommended (``candidates``) and their lowest show id (``first_show``).
    """

    vocabulary: tuple[str, ...]
    points: DataFrame
    space: VectorSpace
    point_count: int
    show_count: int

    @classmethod
    def of(
        cls,
        features: Features,
        numeric_columns: Sequence[str] = MODEL_NUMERIC_COLUMNS,
        labels: Sequence[str] = (),
    ) -> TrainingSet:
        """Aggregate the features by vector and ``labels`` columns, and fit the scaling parameters."""
        points = _aggregate_points(features, numeric_columns, labels)
        return cls(
            features.vocabulary,
            points,
            *features.space(numeric_columns).standardized(points),
        )

    def fit(self, k: int = DEFAULT_K, seed: int | None = DEFAULT_SEED) -> ClusterModel:
        """Fit one model with random initialization, or deterministic initialization if ``seed`` is None."""
        return (
            self.fit_repeatable(k) if seed is None else self.fit_seeded([(k, seed)])[0]
        )

    def fit_seeded(
        self,
        trials: Sequence[kmeans.Trial],
        on_fitted: Callable[[kmeans.Trial], object] = lambda trial: None,
    ) -> list[ClusterModel]:
        """Fit one model per ``(k, seed)``. With at most k distinct vectors, each is its own centre.

        A seeded fit depends on how rows are partitioned. Partitioning here is determined by the data
        alone, so the same seed gives the same clusters on any number of executors.
        """
        num_partitions = min(
            max(math.ceil(self.point_count / _POINTS_PER_PARTITION), 1), _MAX_PARTITIONS
        )
        partitioned_points = self.points.repartition(
            num_partitions, "first_show"
        ).sortWithinPartitions("first_show")
        trials_to_fit = [(k, seed) for k, seed in trials if k < self.point_count]
        centres_by_trial = dict(
            zip(
                trials_to_fit,
                kmeans.fit_seeded(
                    partitioned_points, self.space, trials_to_fit, on_fitted
                ),
            )
        )
        for k, seed in set(trials) - set(trials_to_fit):
            centres_by_trial[k, seed] = self._commonest(k)
            on_fitted((k, seed))
        return [self._model(centres_by_trial[trial]) for trial in trials]

    def fit_repeatable(self, k: int = DEFAULT_K) -> ClusterModel:
        """Fit a deterministic model, using the k most frequent vectors as initial centres."""
        return self._model(
            kmeans.fit_from_centres(self.points, self.space, self._commonest(k))
        )

    def score(self, models: Sequence[ClusterModel]) -> list[GroupingScore]:
        """Compute cluster sizes, cost and silhouette for each model."""
        return score_groupings(
            self.points,
            self.space,
            [group_by_centres(model.centres) for model in models],
        )

    def _commonest(self, k: int) -> np.ndarray:
        return self.space.matrix(
            self.points.orderBy(F.desc("weight"), "first_show").limit(k).toArrow()
        )

    def _model(self, centres: np.ndarray) -> ClusterModel:
        return ClusterModel(self.vocabulary, self.space, self.show_count, centres)


def refit(model: ClusterModel, features: Features) -> ClusterModel:
    """Refit a model on new features, warm-starting from its centres. Scaling and cluster ids are preserved."""
    return replace(
        model,
        centres=kmeans.fit_from_centres(
            _aggregate_points(features, model.space.numbers), model.space, model.centres
        ),
    )


def compare_assignments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of cluster assignments. ``moved`` is false for shows present in only one."""
    before = old.selectExpr("show_id", "cluster_id AS old_cluster_id")
    joined = before.join(new.select("show_id", "cluster_id"), "show_id", "full")
    return joined.withColumn(
        "moved", F.expr("coalesce(old_cluster_id != cluster_id, false)")
    )


def compare_models(
    old: ClusterModel, new: ClusterModel, features: Features
) -> DataFrame:
    """Return each show's cluster and squared distance under both models, and whether it ``moved``."""
    assignments = features.rows.select(
        "show_id",
        old.nearest(features).alias("old"),
        new.nearest(features).alias("new"),
    )
    old_columns = [
        "old.cluster_id AS old_cluster_id",
        "old.squared_distance AS old_squared_distance",
    ]
    return assignments.selectExpr(
        "show_id", *old_columns, "new.*", "old.cluster_id != new.cluster_id AS moved"
    )


def _aggregate_points(
    features: Features, numeric_columns: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    grouped = features.rows.groupBy(
        *dict.fromkeys([*features.space(numeric_columns).columns, *labels])
    )
    agg_exprs = [
        "count(*) AS weight",
        f"count_if(vote_count >= {MIN_VOTES}) AS candidates",
        "min(show_id) AS first_show",
    ]
    return materialize(grouped.agg(*map(F.expr, agg_exprs)))
