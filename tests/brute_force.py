"""Brute-force NumPy reference implementations for testing the distributed algorithms."""

from __future__ import annotations

from collections import Counter

import numpy as np


def nearest_titles(
    queries, candidates, n, decimals=None, other_names_only=False
) -> dict[int, list[tuple]]:
    """Return each query's top ``n`` ``(show_id, name, similarity)``. Input rows are ``(show_id, name, group, vector)``."""
    ids, names, groups, vectors = (np.array(column) for column in zip(*candidates))
    results = {}
    for show_id, name, group, vector in queries:
        norms = np.sqrt(sum(np.square(vector))) * np.sqrt(sum(vectors.T * vectors.T))
        scores = sum(value * axis for value, axis in zip(vector, vectors.T)) / np.where(
            norms > 0, norms, np.inf
        )
        scores = scores if decimals is None else scores.round(decimals)
        best_by_name = {}
        for i in np.lexsort((ids, -scores)):
            if groups[i] == group and not (other_names_only and names[i] == name):
                best_by_name.setdefault(
                    names[i], (int(ids[i]), str(names[i]), float(scores[i]))
                )
            if len(best_by_name) == n:
                break
        results[show_id] = list(best_by_name.values())
    return results


def to_feature_matrix(rows, numeric_columns) -> np.ndarray:
    return np.array(
        [
            [*(row[column] for column in numeric_columns), *map(int, row.genre_flags)]
            for row in rows
        ],
        float,
    )


def standardized(vectors: np.ndarray) -> np.ndarray:
    stddevs = vectors.std(axis=0, ddof=1)
    return (vectors - vectors.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.square(left[:, None] - right).sum(axis=2)


def deterministic_kmeans_labels(vectors: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the ``k`` most frequent vectors. Rows must be sorted by ID."""
    centres = np.array(
        [vector for vector, _ in Counter(map(tuple, vectors)).most_common(k)]
    )
    for _ in range(21):
        labels = squared_distances(vectors, centres).round(9).argmin(axis=1)
        for label in set(labels):
            centres[label] = vectors[labels == label].mean(axis=0)
    return labels


def cost(vectors: np.ndarray, labels: np.ndarray) -> float:
    clusters = [vectors[labels == label] for label in set(labels)]
    return sum(np.square(members - members.mean(axis=0)).sum() for members in clusters)


def nearest_centroid_fraction(vectors: np.ndarray, labels: np.ndarray) -> float:
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    distances = squared_distances(
        vectors,
        np.array([vectors[labels == label].mean(axis=0) for label in unique_labels]),
    )
    return np.mean(
        distances[np.arange(len(label_indices)), label_indices]
        <= distances.min(axis=1) + 1e-9
    )


def silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(squared_distances(vectors, vectors), labels):
        peer_count = np.count_nonzero(labels == label) - 1
        a = distances[labels == label].sum() / max(peer_count, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append((b - a) / max(a, b) if peer_count and a != b else 0)
    return np.mean(scores)
