"""Weighted k-means over points in a ``VectorSpace``, where ``weight`` is the number of rows a point represents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructType

from showsift.concurrency import run_concurrently
from showsift.operators.batches import sum_by_label, sum_over_batches
from showsift.operators.space import VectorSpace
from showsift.sources.scratch import materialize

MAX_ITERATIONS = 20

# Squared distances within this tolerance are treated as equal, so rounding error never decides an assignment.
TOLERANCE = 1e-9

Trial = tuple[int, int]

# A seeded fit has converged once no centre moves further than this.
_CONVERGENCE_TOLERANCE = 1e-4

# When k * k * width reaches this threshold, MLlib collects all pairwise centre distances on every iteration.
_MANY_CENTRE_PAIRS = 1_000_000

_BLOCK_DISTANCES = 2**16

_ASSIGNMENT_SCHEMA = (
    StructType().add("cluster_id", IntegerType()).add("squared_distance", DoubleType())
)


def fit_seeded(
    points_df: DataFrame,
    space: VectorSpace,
    trials: Sequence[Trial],
    on_fitted: Callable[[Trial], object],
) -> list[np.ndarray]:
    """Fit centres for each ``(k, seed)`` using Lloyd's algorithm with MLlib's seeded initialization.

    The fits run concurrently, and each calls ``on_fitted`` on completion. For large k, MLlib only initializes
    the centres: its iterations collect O(k^2) data, although one sum per centre is enough.
    """
    training_df = materialize(
        points_df.select(
            array_to_vector(space.vector()).alias("features"), "weight", *space.columns
        )
    )

    def fit_mllib(k: int, seed: int, max_iterations: int) -> np.ndarray:
        model = KMeans(
            k=k,
            seed=seed,
            maxIter=max_iterations,
            tol=_CONVERGENCE_TOLERANCE,
            weightCol="weight",
        ).fit(training_df)
        return np.array(model.clusterCenters())

    def fit_trial(k: int, seed: int) -> np.ndarray:
        if k * k * space.width < _MANY_CENTRE_PAIRS:
            centres = fit_mllib(k, seed, MAX_ITERATIONS)
        else:
            centres = _fit_mllib_compatible(
                training_df.drop("features"), space, fit_mllib(k, seed, 0)
            )
        on_fitted((k, seed))
        return centres

    return run_concurrently(
        points_df.sparkSession, [partial(fit_trial, k, seed) for k, seed in trials]
    )


def fit_from_centres(
    points_df: DataFrame, space: VectorSpace, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm from the given initial centres, which MLlib's DataFrame API does not support.

    Each iteration is one pass without a shuffle, and cluster ids are preserved.
    """
    for _ in range(MAX_ITERATIONS):
        new_centres = update_centres(centres, *cluster_sums(points_df, space, centres))
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def cluster_sums(
    points_df: DataFrame,
    space: VectorSpace,
    centres: np.ndarray,
    assign_fn: Callable[
        [np.ndarray, np.ndarray], np.ndarray
    ] = lambda vectors, centres: nearest(vectors, centres)[0],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and weighted sum of the points that ``assign_fn`` assigns to each centre."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        vectors = space.matrix(batch)
        weights = batch["weight"].to_numpy()[:, None]
        return sum_by_label(
            assign_fn(vectors, centres),
            np.hstack([weights, weights * vectors]),
            len(centres),
        )

    totals = sum_over_batches(points_df, sum_batch, (len(centres), space.width + 1))
    return totals[:, 0], totals[:, 1:]


def update_centres(
    centres: np.ndarray, weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return each cluster's weighted mean. Clusters with zero weight keep their current centre."""
    return np.divide(
        sums, weights[:, None], out=centres.copy(), where=weights[:, None] > 0
    )


def nearest_centre(space: VectorSpace, centres: np.ndarray) -> Column:
    """Return a struct column with each row's nearest ``cluster_id`` and its ``squared_distance`` to that centre."""

    def assign_clusters(vectors: np.ndarray) -> pa.Array:
        labels, distances = nearest(vectors, centres)
        columns = [
            pa.array(labels, pa.int32()),
            pa.array(np.where(distances < TOLERANCE, 0.0, distances)),
        ]
        return pa.StructArray.from_arrays(columns, _ASSIGNMENT_SCHEMA.names)

    return space.apply(assign_clusters, _ASSIGNMENT_SCHEMA)


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre and the squared distance to it. Ties go to the lowest index."""
    distances = squared_distances(vectors, centres)
    labels = (distances <= distances.min(axis=1, keepdims=True) + TOLERANCE).argmax(
        axis=1
    )
    return labels, distances[np.arange(len(labels)), labels]


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the vectors-by-centres matrix of squared distances. Subtracting first keeps small distances precise."""
    deltas = (vectors - centre for centre in centres)
    return np.column_stack([np.einsum("ij,ij->i", delta, delta) for delta in deltas])


def _fit_mllib_compatible(
    points_df: DataFrame, space: VectorSpace, centres: np.ndarray
) -> np.ndarray:
    """Like ``fit_from_centres``, but with MLlib's rounding and convergence check, since rounding breaks its ties."""
    for _ in range(MAX_ITERATIONS):
        weights, sums = cluster_sums(points_df, space, centres, _nearest_exact)
        previous_centres = centres
        centres = centres.copy()
        has_weight = weights > 0
        centres[has_weight] = sums[has_weight] * (1 / weights[has_weight, None])
        if (
            np.linalg.norm(centres - previous_centres, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            break
    return centres


def _nearest_exact(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre with no tolerance, summing squared differences axis by axis."""
    centre_axes = np.ascontiguousarray(centres.T)
    block_size = max(_BLOCK_DISTANCES // len(centres), 1)

    def assign_clusters(block: np.ndarray) -> np.ndarray:
        return sum(
            np.square(values[:, None] - axis)
            for values, axis in zip(block.T, centre_axes)
        ).argmin(axis=1)

    return np.concatenate(
        [
            assign_clusters(vectors[start : start + block_size])
            for start in range(0, len(vectors), block_size)
        ]
    )
