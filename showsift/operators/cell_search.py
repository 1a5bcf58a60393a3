"""Per-task search for the nearest-neighbour join: find the top titles in one cell for a slice of queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from showsift.operators.batches import group_indices_by_value
from showsift.operators.boxtree import BoxTree
from showsift.operators.space import VectorSpace

# Query row indices, candidate row indices and their similarities.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

_LEAF_ROWS = 512
_QUERY_BLOCK = 256

# When a leaf's ratio of distinct titles is below this, it is cheaper to consider only each title's best show.
_DISTINCT_RATIO_THRESHOLD = 0.9

# Upper bound on the floating-point error of a cosine similarity, regardless of summation order.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Ranking:
    """Neighbour ranking: the ``n`` most similar titles, each scored by its best show, with ties broken by lowest id.

    If ``decimals`` is set, similarities are rounded before they are compared.
    """

    n: int
    decimals: int | None = None

    @property
    def margin(self) -> float:
        """The maximum difference between two computed similarities that could still tie."""
        return _ROUNDING_TOLERANCE + (
            0.0 if self.decimals is None else 10.0**-self.decimals
        )

    def squared_radii(self, thresholds: np.ndarray) -> np.ndarray:
        """Convert minimum similarity ``thresholds`` to squared search radii around the unit query vectors."""
        return 2 * (1 - thresholds + self.margin)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero vectors are left unchanged, so their similarity to any vector is 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def search_tile(
    asked: pa.Table,
    held: pa.Table,
    space: VectorSpace,
    ranking: Ranking,
    cells: BoxTree | None,
    home: int,
) -> dict[str, pa.Array]:
    """Find the nearest neighbours of the queries in ``asked`` among the candidates in ``held``.

    Returns each query's ``neighbours``, the minimum similarity a better match must reach (``floor``),
    and the leaves of ``cells`` other than ``home`` that could contain one (``further``).
    """
    held = held.sort_by("show_id") if len(asked) else held.slice(0, 0)
    query_vectors = space.matrix(asked)
    thresholds = asked["floor"].to_numpy().copy()
    ids = held["show_id"].combine_chunks()
    names = held["name"].combine_chunks()
    titles = names.dictionary_encode().indices.to_numpy()
    query_idx, candidate_idx, similarity = _best_matches(
        query_vectors, thresholds, space.matrix(held), titles, ranking
    )
    fields = {
        "show_id": ids.take(candidate_idx),
        "name": names.take(candidate_idx),
        "similarity": similarity,
    }
    matches = pa.StructArray.from_arrays(fields.values(), list(fields))
    offsets = np.searchsorted(query_idx, np.arange(len(asked) + 1))
    has_n_matches = np.diff(offsets) == ranking.n
    thresholds[has_n_matches] = np.maximum(
        thresholds[has_n_matches], similarity[offsets[1:][has_n_matches] - 1]
    )
    return {
        "neighbours": pa.ListArray.from_arrays(offsets, matches),
        "floor": pa.array(thresholds),
        "further": _find_cells_in_radius(
            cells, home, unit_vectors(query_vectors), ranking.squared_radii(thresholds)
        ),
    }


def _best_matches(
    queries: np.ndarray,
    thresholds: np.ndarray,
    candidates: np.ndarray,
    titles: np.ndarray,
    ranking: Ranking,
) -> Matches:
    """Return the top matches, sorted by query and rank. Matches below a query's threshold may be omitted.

    Candidates must be in tie-break order, and ``titles`` holds their dictionary-encoded names. A title
    frequent enough to fill several leaves is searched separately for its single best show.
    """
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for title, rows in group_indices_by_value(
        np.where(np.bincount(titles)[titles] > 4 * _LEAF_ROWS, titles, -1)
    ):
        group_ranking = ranking if title < 0 else replace(ranking, n=1)
        query_idx, candidate_idx, similarity = _TreeSearch(
            queries, thresholds, candidates[rows], titles[rows], group_ranking
        ).run()
        matches.append((query_idx, rows[candidate_idx], similarity))
    return _top_titles(*map(np.concatenate, zip(*matches)), titles, ranking.n)


class _TreeSearch:
    """Branch-and-bound search for a small set of matches per query that is guaranteed to include its top titles.

    Titles are hashed into buckets, and each query tracks its best score per bucket. At least n distinct
    titles reach the n-th best of those scores, so it is a lower bound on the top-n similarities. The query's
    own leaf sets this threshold first, and other leaves are scanned only if they could meet it.
    """

    def __init__(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        candidates: np.ndarray,
        titles: np.ndarray,
        ranking: Ranking,
    ):
        self.queries = np.asfortranarray(queries)
        self.unit_queries = unit_vectors(queries)
        self.candidates = np.asfortranarray(candidates)
        self.unit_candidates = unit_vectors(candidates)
        self.titles = titles
        self.buckets = titles % (3 * ranking.n)
        self.ranking = ranking
        self.best = np.full((len(queries), 3 * ranking.n), -np.inf)
        self.floors = thresholds.copy()

    def run(self) -> Matches:
        tree = BoxTree.grow(self.unit_candidates, _LEAF_ROWS)
        candidates_by_leaf = dict(
            group_indices_by_value(tree.home_leaves(self.unit_candidates))
        )
        query_leaves = tree.home_leaves(self.unit_queries)
        matches = [
            hits
            for leaf, rows in group_indices_by_value(query_leaves)
            for hits in self._scan(rows, candidates_by_leaf[leaf])
        ]
        squared_radii = self.ranking.squared_radii(self.floors)
        for leaf, rows in tree.leaves_near(self.unit_queries, squared_radii):
            matches += self._scan(
                rows[query_leaves[rows] != leaf], candidates_by_leaf[leaf]
            )
            squared_radii[rows] = self.ranking.squared_radii(self.floors[rows])
        query_idx, candidate_idx, scores = map(np.concatenate, zip(*matches))
        meets_threshold = scores >= self.floors[query_idx] - self.ranking.margin
        return self._scored(query_idx[meets_threshold], candidate_idx[meets_threshold])

    def _scan(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator[Matches]:
        """Score queries against a leaf's candidates, tighten their thresholds, and yield pairs that may still qualify."""
        candidate_idx = candidate_idx[
            np.lexsort((self.titles[candidate_idx], self.buckets[candidate_idx]))
        ]
        buckets, bucket_starts = np.unique(
            self.buckets[candidate_idx], return_index=True
        )
        is_new_title = np.diff(self.titles[candidate_idx], prepend=-1) != 0
        for start in range(0, len(query_idx), _QUERY_BLOCK):
            rows = query_idx[start : start + _QUERY_BLOCK]
            scores = self.unit_queries[rows] @ self.unit_candidates[candidate_idx].T
            best_scores = self.best[rows]
            best_scores[:, buckets] = np.maximum(
                best_scores[:, buckets],
                np.maximum.reduceat(scores, bucket_starts, axis=1),
            )
            self.best[rows] = best_scores
            self.floors[rows] = np.maximum(
                self.floors[rows], np.sort(best_scores, axis=1)[:, -self.ranking.n]
            )
            thresholds = self.floors[rows, None]
            if is_new_title.mean() < _DISTINCT_RATIO_THRESHOLD:
                max_per_title = np.maximum.reduceat(
                    scores, np.flatnonzero(is_new_title), axis=1
                )
                thresholds = np.maximum(thresholds, max_per_title)[
                    :, is_new_title.cumsum() - 1
                ]
            hits = np.flatnonzero(scores >= thresholds - self.ranking.margin)
            pairs = (
                rows[hits // len(candidate_idx)],
                candidate_idx[hits % len(candidate_idx)],
            )
            # Reduce large sets of near ties to the top n immediately to bound memory usage.
            if len(hits) > best_scores.size:
                yield _top_titles(*self._scored(*pairs), self.titles, self.ranking.n)
            else:
                yield *pairs, scores.ravel()[hits]

    def _scored(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> Matches:
        similarity = _cosine_similarities(
            self.queries, query_idx, self.candidates, candidate_idx
        )
        decimals = self.ranking.decimals
        return (
            query_idx,
            candidate_idx,
            similarity if decimals is None else similarity.round(decimals),
        )


def _top_titles(
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    similarity: np.ndarray,
    titles: np.ndarray,
    n: int,
) -> Matches:
    """Sort matches by query and rank, deduplicate each query's matches by title, and keep its top ``n``."""
    order = np.lexsort((candidate_idx, -similarity, query_idx))
    _, first_per_title = np.unique(
        (query_idx * (titles.max(initial=0) + 1) + titles[candidate_idx])[order],
        return_index=True,
    )
    order = order[np.sort(first_per_title)]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    order = order[ranks < n]
    return query_idx[order], candidate_idx[order], similarity[order]


def _find_cells_in_radius(
    cells: BoxTree | None, home: int, points: np.ndarray, squared_radii: np.ndarray
) -> pa.Array:
    rows_by_cell = (dict(cells.leaves_near(points, squared_radii)) if cells else {}) | {
        home: np.zeros(0, int)
    }
    rows = np.concatenate(list(rows_by_cell.values()))
    cell_ids = np.repeat(
        list(rows_by_cell), [len(cell_rows) for cell_rows in rows_by_cell.values()]
    ).astype(np.int32)
    order = np.argsort(rows)
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[order], np.arange(len(points) + 1)), cell_ids[order]
    )


def _cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities axis by axis so equal vectors score identically, which matmul does not guarantee."""
    dot_products, left_squares, right_squares = np.zeros((3, len(left_rows)))
    for left_axis, right_axis in zip(left.T, right.T):
        a = left_axis[left_rows]
        b = right_axis[right_rows]
        dot_products += a * b
        left_squares += a * a
        right_squares += b * b
    norm_products = np.sqrt(left_squares) * np.sqrt(right_squares)
    return np.divide(
        dot_products,
        norm_products,
        out=np.zeros(len(norm_products)),
        where=norm_products > 0,
    )
