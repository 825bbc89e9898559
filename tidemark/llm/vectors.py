"""Utilities for validating and normalizing embeddings and fitting centroids on a sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
)

from tidemark.functions.columns import named

# Maximum number of entries in a dot product matrix, which bounds per-task memory usage.
MAX_PRODUCTS_PER_BLOCK = 1 << 20


def select_id_and_vector(
    df: DataFrame, id_col: str, vector_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `vec_id`, `vector` and `extra_cols`, preserving float32 to halve shuffle size."""
    is_float32 = df.select(named(vector_col)).dtypes[0][1] == "array<float>"
    vector = named(vector_col).cast("array<float>" if is_float32 else "array<double>")
    return df.select(
        named(id_col).cast("long").alias("vec_id"), vector.alias("vector"), *extra_cols
    )


def is_valid_embedding() -> Column:
    """Return a predicate for rows with a non-null ID and a finite, nonzero vector."""
    # array_contains returns null rather than false if the vector has a null, so those fail too.
    has_no_missing = ~array_contains("vector", lit(float("nan")).cast("float"))
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_missing
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return coalesce(is_valid, lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def normalize_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms.

    Rows are rescaled first to avoid overflow when squaring. Zero vectors remain zero.
    """
    max_abs = np.maximum(np.abs(vectors).max(axis=1, keepdims=True), np.nextafter(0, 1))
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (
        vectors / max_abs / np.maximum(scaled_norms, 1),
        (scaled_norms * max_abs)[:, 0],
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return normalize_with_norms(vectors)[0]


def iter_row_blocks(rows: int, columns: int) -> Iterator[slice]:
    """Yield row slices small enough that their dot products with `columns` vectors fit in memory."""
    block_size = max(1, MAX_PRODUCTS_PER_BLOCK // max(columns, 1))
    return (slice(start, start + block_size) for start in range(0, rows, block_size))


def spherical_kmeans(
    points: np.ndarray, num_clusters: int, num_iterations: int = 10
) -> np.ndarray:
    """Fit up to `num_clusters` distinct unit centroids. `points` must be shuffled unit vectors."""
    centroids = points[:num_clusters]
    for _ in range(num_iterations):
        sums = np.zeros_like(centroids)
        for block in iter_row_blocks(len(points), len(centroids)):
            np.add.at(sums, (points[block] @ centroids.T).argmax(axis=1), points[block])
        centroids = np.where(
            sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
        )
    return np.unique(centroids, axis=0)


def balanced_centroids(
    points: np.ndarray, num_clusters: int, num_iterations: int = 5
) -> np.ndarray:
    """Return the unit centroids of `num_clusters` equal-sized clusters, using recursive bisection.

    Each split runs 2-means with fixed cluster sizes. Sibling clusters are adjacent in the output.
    """
    if num_clusters == 1:
        return l2_normalize(points.mean(axis=0, keepdims=True))
    split_idx = len(points) * (num_clusters // 2) // num_clusters
    direction = points[-1] - points[0]
    for _ in range(num_iterations):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = (left, num_clusters // 2), (right, num_clusters - num_clusters // 2)
    return np.concatenate(
        [balanced_centroids(*half, num_iterations) for half in halves]
    )
