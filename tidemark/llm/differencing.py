"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp."""

from __future__ import annotations

import heapq
import math

import numpy as np


def partition(sizes: np.ndarray, num_parts: int) -> np.ndarray:
    """Split `sizes` into `num_parts` subsets of near-equal sum and return each item's subset index.

    `sizes` must be non-empty and positive. Each item starts as its own partial partition. The two
    with the largest imbalance are merged, pairing the largest subset of one with the smallest of
    the other, until one partition remains.
    """
    # A partial partition stores only its non-empty subsets, as a heap of (sum, representative item).
    queue = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(queue)
    parents = list(range(len(sizes)))
    while len(queue) > 1:
        _, tiebreaker, max_load, larger = heapq.heappop(queue)
        _, _, other_max_load, smaller = heapq.heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        # Large subsets pair with the other side's empty ones first, so only the smallest are merged.
        to_merge = [
            heapq.heappop(larger) for _ in range(len(larger) + len(smaller) - num_parts)
        ]
        for load, item in sorted(smaller):
            if to_merge:
                paired_load, paired_item = to_merge.pop()
                parents[paired_item], load = item, load + paired_load
                max_load = max(max_load, load)
            heapq.heappush(larger, (load, item))
        imbalance = max_load - (larger[0][0] if len(larger) == num_parts else 0)
        heapq.heappush(queue, (-imbalance, tiebreaker, max_load, larger))

    roots = np.array(parents)
    while not np.array_equal(roots, roots[roots]):
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]


def assign_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items into bins and return each item's bin index. No size may exceed `capacity`.

    The bin count starts at its lower bound and grows to cover the overflow until all items fit.
    """
    num_bins = math.ceil(sizes.sum() / capacity)
    while True:
        bin_ids = partition(sizes, num_bins)
        overflow = np.maximum(np.bincount(bin_ids, sizes) - capacity, 0).sum()
        if not overflow:
            return bin_ids
        num_bins += math.ceil(overflow / capacity)
