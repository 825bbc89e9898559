"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Each task reduces its vectors to a mean and a centred scatter matrix, which are merged by tree
aggregation. The covariance is decomposed by `spectral.top_eigenpairs`, and the resulting transform
is broadcast. No vectors are shuffled or sampled, and the amount of data collected to the driver
depends only on the vector dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tidemark.functions.columns import ColumnOrName, as_column, named
from tidemark.llm import arrays, spectral, vectors

# Limit on total entries across all covariances. Caps the broadcast at 128 MB, or 4,096 dimensions.
MAX_COVARIANCE_ENTRIES = 1 << 24

# Fan-in of the tree aggregation that merges per-task moments.
_MERGE_FAN_IN = 64

# Components below this fraction of the largest variance are treated as rounding noise.
_MIN_VARIANCE_RATIO = 1e-11

_MOMENTS_SCHEMA = "length long, count long, mean binary, scatter binary"


class Moments(NamedTuple):
    """Count, mean and scatter matrix (sum of outer products of the mean-centred vectors)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


class Whitening(NamedTuple):
    """A fitted transform. Columns of `components` are unit eigenvectors, by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    values = as_column(vector).cast("array<double>")
    # `array_contains` returns null rather than false if the vector contains a null.
    has_no_nan = ~array_contains(values, float("nan"))
    is_finite = greatest(array_max(values), -array_min(values)) < float("inf")
    return coalesce(has_no_nan & is_finite, lit(False))


def fit_whitening(
    embeddings: DataFrame,
    n_components: int | None = None,
    vector_col: str = "embedding",
) -> dict[int, Whitening]:
    """Fit one whitening transform per vector length, keeping the top `n_components` (default: all).

    Uses the population covariance of all rows, including duplicates and zero vectors. Vectors that
    are null, empty or contain a null or non-finite entry are skipped, and other columns are
    ignored. Zero-variance directions can't be scaled and are dropped, so a single row yields no
    components and an empty table yields no transform. Components with equal variance get an
    arbitrary orthogonal basis.
    """
    if n_components is not None and n_components < 1:
        raise ValueError(f"components must be positive, unlike {n_components}")
    models = {}
    for length, (count, mean, scatter) in moments(embeddings, vector_col).items():
        variances, eigenvectors = spectral.top_eigenpairs(scatter / count, n_components)
        mask = variances > _MIN_VARIANCE_RATIO * variances[0]
        total_variance = float(np.trace(scatter)) / count
        models[length] = Whitening(
            count, mean, eigenvectors[:, mask], variances[mask], total_variance
        )
    return models


def whitened(
    spark: SparkSession, vector: ColumnOrName, models: Mapping[int, Whitening]
) -> Column:
    """Project a vector onto the fitted components and divide by their standard deviations.

    Returns null for vectors that `fit_whitening` would skip, or whose length has no model. The
    result is a column expression, so all rows (including duplicates) and other columns are kept.
    """
    transforms = {
        n: (m.mean, m.components / np.sqrt(m.variances)) for n, m in models.items()
    }
    broadcast_transforms = spark.sparkContext.broadcast(transforms)

    def project(batch: pa.Array) -> pa.Array:
        chunks = [pa.nulls(1, pa.list_(pa.float64()))]
        take_indices = np.zeros(len(batch), np.int64)
        for length, row_indices in _group_rows_by_length(batch):
            if length in broadcast_transforms.value:
                mean, projection = broadcast_transforms.value[length]
                projected = (
                    vectors.to_matrix(batch.take(row_indices)) - mean
                ) @ projection
                take_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                    len(row_indices)
                )
                offsets = np.arange(len(row_indices) + 1) * projected.shape[1]
                chunks.append(arrays.list_array(projected.ravel(), offsets))
        return pa.concat_arrays(chunks).take(take_indices)

    # Mark as nondeterministic so the optimizer doesn't inline the UDF into every use of its result.
    project_udf = arrow_udf(project, "array<double>").asNondeterministic()
    return project_udf(when(is_finite_vector(vector), as_column(vector)))


def identity_error(df: DataFrame, vector_col: str) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    moments_by_length = moments(df, vector_col).items()
    errors = (
        np.abs(m.scatter / m.count - np.eye(length)).max()
        for length, m in moments_by_length
    )
    return float(max(errors, default=0))


def moments(df: DataFrame, vector_col: str) -> dict[int, Moments]:
    """Compute the moments of the finite vectors, grouped by vector length, in a single scan."""
    valid_df = df.select(named(vector_col).alias("vector")).filter(
        is_finite_vector("vector")
    )
    partial_df = valid_df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    for num_tasks in (_MERGE_FAN_IN, 1):
        task_id = spark_partition_id() % num_tasks
        partial_df = (
            partial_df.withColumn("task", task_id)
            .repartition("length", "task")
            .drop("task")
        )
        partial_df = partial_df.mapInArrow(
            lambda batches: _moments_to_batches(_moments_from_batches(batches)),
            _MOMENTS_SCHEMA,
        )
    return _merge_moments(_moments_from_batches(partial_df.toArrow().to_batches()))


def _group_rows_by_length(batch: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
    return (
        (int(length), np.flatnonzero(lengths == length))
        for length in np.unique(lengths)
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_block_moments(block: pa.Array) -> Moments:
        points = vectors.to_matrix(block)
        _check_covariance_size([points.shape[1]])
        # Shift by the first point so constant entries have exactly zero variance at any magnitude.
        shifted = points - points[0]
        centred = shifted - shifted.mean(axis=0)
        return Moments(
            len(points), points[0] + shifted.mean(axis=0), centred.T @ centred
        )

    return _moments_to_batches(
        compute_block_moments(batch["vector"].take(row_indices[block]))
        for batch in batches
        for length, row_indices in _group_rows_by_length(batch["vector"])
        for block in vectors.iter_row_blocks(len(row_indices), length)
    )


def _merged(one: Moments, other: Moments) -> Moments:
    """Merge moments with the Chan-Golub-LeVeque update, which multiplies only centred values."""
    count = one.count + other.count
    delta = other.mean - one.mean
    between_scatter = np.outer(delta, delta) * (one.count * other.count / count)
    mean = one.mean + delta * (other.count / count)
    return Moments(count, mean, one.scatter + other.scatter + between_scatter)


def _merge_moments(partials: Iterable[Moments]) -> dict[int, Moments]:
    totals: dict[int, Moments] = {}
    for partial in partials:
        length = len(partial.mean)
        totals[length] = reduce(_merged, filter(None, [totals.get(length), partial]))
        _check_covariance_size(totals)
        if not np.isfinite(totals[length].scatter).all():
            raise OverflowError("The vectors' covariance is beyond double precision")
    return totals


def _check_covariance_size(lengths: Iterable[int]) -> None:
    if sum(length**2 for length in lengths) > MAX_COVARIANCE_ENTRIES:
        raise ValueError(
            f"The vectors' covariances have more than {MAX_COVARIANCE_ENTRIES} entries"
        )


def _moments_to_batches(partials: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
    for length, (count, mean, scatter) in _merge_moments(partials).items():
        row = [length], [count], [mean.tobytes()], [scatter.tobytes()]
        yield pa.record_batch(list(row), names=["length", *Moments._fields])


def _moments_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for count, mean, scatter in zip(*batch.select(list(Moments._fields)).columns):
            mean, scatter = (
                np.frombuffer(values.as_py()) for values in (mean, scatter)
            )
            yield Moments(count.as_py(), mean, scatter.reshape(len(mean), -1))
