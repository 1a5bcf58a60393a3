"""Exact clustering cost and silhouette scores for weighted points, in linear time.

With squared Euclidean distance, a point's mean distance to a group's members is its distance to their
mean plus their variance, so no pairwise distances are needed. MLlib's evaluator uses the same
identity, but has no per-group metrics and doesn't treat weights as frequency weights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from showsift.operators.batches import sum_by_label, sum_over_batches
from showsift.operators.kmeans import TOLERANCE, nearest, squared_distances
from showsift.operators.space import VectorSpace


class Grouping(NamedTuple):
    """A group assignment: ``label`` maps a batch of points and their vectors to labels in ``range(count)``."""

    count: int
    label: Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def group_by_centres(centres: np.ndarray) -> Grouping:
    return Grouping(len(centres), lambda _, vectors: nearest(vectors, centres)[0])


def group_by_column(column: str, values: Sequence) -> Grouping:
    """Group by a column. ``values`` must list all its distinct values and may include None."""

    def assign_labels(batch: pa.RecordBatch, _: np.ndarray) -> np.ndarray:
        return pc.index_in(
            batch[column], pa.array(values, batch[column].type)
        ).to_numpy()

    return Grouping(len(values), assign_labels)


@dataclass(frozen=True)
class GroupScore:
    """A group's size, sum of squared distances to its mean, and mean silhouette (None if it is the only group)."""

    size: int
    cost: float
    silhouette: float | None


@dataclass(frozen=True)
class GroupingScore:
    """The scores and means of the non-empty groups by label, plus the overall score."""

    groups: dict[int, GroupScore]
    overall: GroupScore
    means: np.ndarray

    def cost_to(self, centres: np.ndarray) -> float:
        """Return the sum of squared distances to ``centres``, which differ from the means until a fit converges."""
        squared_offsets = np.square(self.means - centres).sum(axis=1)
        return self.overall.cost + float(
            sum(
                group.size * squared_offsets[label]
                for label, group in self.groups.items()
            )
        )

    @property
    def min_size(self) -> int | None:
        return min((group.size for group in self.groups.values()), default=None)

    @property
    def max_size(self) -> int | None:
        return max((group.size for group in self.groups.values()), default=None)


def score_groupings(
    points: DataFrame, space: VectorSpace, groupings: Sequence[Grouping]
) -> list[GroupingScore]:
    """Score any number of groupings in three shared passes: one each for means, costs and silhouettes."""
    end_offsets = np.cumsum([grouping.count for grouping in groupings])

    def sum_by_group(
        metric: Callable[[int, np.ndarray, np.ndarray], np.ndarray], width: int = 1
    ) -> list[np.ndarray]:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            vectors = space.matrix(batch)
            weights = batch["weight"].to_numpy()[:, None]
            partial_sums = []
            for i, grouping in enumerate(groupings):
                labels = grouping.label(batch, vectors)
                values = metric(i, vectors, labels).reshape(-1, width)
                partial_sums.append(
                    sum_by_label(labels, weights * values, grouping.count)
                )
            return np.vstack(partial_sums)

        return np.split(
            sum_over_batches(points, aggregate_batch, (end_offsets[-1], width)),
            end_offsets[:-1],
        )

    sums = sum_by_group(
        lambda _, vectors, labels: np.column_stack([np.ones(len(labels)), vectors]),
        space.width + 1,
    )
    sizes = [total[:, :1] for total in sums]
    means = [total[:, 1:] / np.maximum(total[:, :1], 1) for total in sums]
    costs = sum_by_group(
        lambda i, vectors, labels: np.square(vectors - means[i][labels]).sum(axis=1)
    )
    scores = sum_by_group(
        lambda i, vectors, labels: _silhouettes(
            vectors, labels, sizes[i][:, 0], means[i], costs[i][:, 0]
        )
    )
    return [
        _summarize(np.hstack(stats), mean)
        for *stats, mean in zip(sizes, costs, scores, means)
    ]


def _silhouettes(
    vectors: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    if np.count_nonzero(sizes) < 2:
        return np.zeros(len(labels))
    variances = np.divide(
        costs, sizes, out=np.full(len(sizes), np.inf), where=sizes > 0
    )
    distances = squared_distances(vectors, means) + variances
    own_group_idx = (np.arange(len(labels)), labels)
    peer_counts = sizes[labels] - 1
    intra_dist = (
        distances[own_group_idx] * (peer_counts + 1) / np.maximum(peer_counts, 1)
    )
    distances[own_group_idx] = np.inf
    inter_dist = distances.min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(labels)),
        where=(peer_counts > 0) & (max_dist > TOLERANCE**2),
    )


def _summarize(totals: np.ndarray, means: np.ndarray) -> GroupingScore:
    labels = np.flatnonzero(totals[:, 0])

    def build_score(size: float, cost: float, silhouette_sum: float) -> GroupScore:
        silhouette = silhouette_sum / size if len(labels) > 1 else None
        return GroupScore(int(size), cost if cost >= TOLERANCE else 0.0, silhouette)

    groups = {int(label): build_score(*totals[label].tolist()) for label in labels}
    return GroupingScore(groups, build_score(*totals.sum(axis=0).tolist()), means)
