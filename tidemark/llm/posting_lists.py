"""The per-task, in-memory part of a posting-list index: a subset of centroids and their graph."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm import arrays, vectors

_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16


def lift_to_sphere(points: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors onto a unit sphere with one extra dimension (Neyshabur and Srebro, 2015).

    The larger a vector's inner product with a query, the nearer it is to that query lifted with a
    `radius` of 0. Norms greater than `radius` are clipped to it.
    """
    directions, norms = vectors.normalize_with_norms(points)
    scaled_norms = np.where(norms < radius, norms / (radius or 1), 1)[:, None]
    return np.hstack([directions * scaled_norms, np.sqrt(1 - scaled_norms**2)])


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return Euclidean distances between unit vectors, floored at an epsilon for stable ratios."""
    return np.sqrt(np.maximum(2 - 2 * (points @ centroids.T), 1e-12))


def nearest(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of up to `count` nearest centroids per point, nearest first."""
    indices = []
    dists = []
    count = min(count, len(centroids))
    for block in vectors.iter_row_blocks(len(points), len(centroids)):
        block_dists = distances(points[block], centroids)
        top_indices = np.argpartition(block_dists, count - 1, axis=1)[:, :count]
        order = np.take_along_axis(block_dists, top_indices, 1).argsort(axis=1)
        indices.append(np.take_along_axis(top_indices, order, 1))
        dists.append(np.take_along_axis(block_dists, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(dists)


def build_graph_edges(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to its nearest neighbours, plus a ring edge so that all are reachable."""
    successors = np.roll(np.arange(len(centroids)), -1)
    return np.column_stack(
        [nearest(centroids, centroids, _GRAPH_DEGREE)[0], successors]
    )


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    edges: np.ndarray
    list_sizes: np.ndarray

    def lists_for(
        self, query: np.ndarray, ratio: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting lists to probe and their centroid distances, using beam search.

        Selects lists within `ratio` times the smallest distance found. The radius is widened to
        include a list of more than `k` rows, so a query gets `k` results whenever the index has
        that many.
        """
        visited = np.zeros(len(self.centroids), bool)
        candidates = np.empty(0, int)
        dists = np.empty(0)
        expanded = np.empty(0, bool)
        frontier = np.arange(0, len(visited), math.ceil(len(visited) / _BEAM_WIDTH))
        while len(frontier):
            visited[frontier] = True
            candidates = np.append(candidates, frontier)
            dists = np.append(dists, distances(query, self.centroids[frontier]))
            expanded = np.append(expanded, np.zeros(len(frontier), bool))
            radius = max(
                ratio * dists.min(),
                dists[self.list_sizes[candidates] > k].min(initial=np.inf),
            )
            to_expand = ~expanded & (
                dists <= max(radius, np.sort(dists)[:_BEAM_WIDTH][-1])
            )
            expanded |= to_expand
            neighbours = self.edges[candidates[to_expand]].ravel()
            frontier = np.unique(neighbours[~visited[neighbours]])
        return candidates[dists <= radius], dists[dists <= radius]


class Vectors(NamedTuple):
    """Vectors with their ids. `shared` flags those that represent multiple duplicate rows."""

    points: np.ndarray
    ids: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Vectors:
        copies = (
            rows["copies"].to_numpy()
            if "copies" in rows.column_names
            else np.ones(len(rows))
        )
        return cls(
            vectors.to_matrix(rows["vector"]), rows["vec_id"].to_numpy(), copies > 1
        )

    def take(self, indices: np.ndarray) -> Vectors:
        return self._make(values[indices] for values in self)


def find_top_k_matches(
    query_vectors: Vectors,
    candidates: Vectors,
    k: int,
    min_scores: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and scores for each query's top `k` matches.

    Candidates below the query's `min_scores` threshold are pruned. Self-matches (same id) are
    excluded unless the candidate also represents other rows.

    Matrix multiplication rounds differently from block to block, so it is only used to shortlist.
    Final scores are summed in dimension order, so that identical vectors get identical scores.
    """
    (queries, query_ids, _), (points, ids, shared), matches = (
        query_vectors,
        candidates,
        [],
    )
    tolerance = 1e-12 * np.abs(points).max() * np.abs(queries).sum(axis=1)
    for block in vectors.iter_row_blocks(len(queries), len(points)):
        is_eligible = (query_ids[block, None] != ids) | shared
        approx_scores = np.where(is_eligible, queries[block] @ points.T, -np.inf)
        cutoffs = np.broadcast_to(min_scores, len(queries))[block].copy()
        if len(
            over_limit := np.flatnonzero(
                (approx_scores >= cutoffs[:, None]).sum(axis=1) > k
            )
        ):
            cutoffs[over_limit] = np.partition(approx_scores[over_limit], -k, axis=1)[
                :, -k
            ]
        query_idx, point_idx = np.nonzero(
            is_eligible & (approx_scores >= (cutoffs - tolerance[block])[:, None])
        )
        query_idx, scores = query_idx + block.start, np.empty(len(query_idx))
        for pairs in vectors.iter_row_blocks(len(query_idx), points.shape[1]):
            scores[pairs] = (
                queries[query_idx[pairs]] * points[point_idx[pairs]]
            ).cumsum(axis=1)[:, -1]
        top_k = top_k_indices(query_idx, scores, ids[point_idx], k)
        matches.append((query_idx[top_k], point_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*matches)))


def top_k_indices(
    queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` distinct matches. Ties go to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    is_duplicate = np.arange(len(order)) > 0
    for values in (queries[order], scores[order], ids[order]):
        is_duplicate[1:] &= values[1:] == values[:-1]
    order = order[~is_duplicate]
    offsets = arrays.run_offsets(queries[order])
    return order[arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
