"""Pack each market's mart rows into one array that Spark can join to models, replicate and distribute.

The mart has one row per market and date, so sequence length is bounded: thirty years take about half
a megabyte. Use `long_sequences` for sequences of unbounded length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, floor, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.columns import ColumnOrName, exclude_names
from tidemark.operators.joins import lookup_join
from tidemark.series.features import MODEL_FEATURES
from tidemark.session import get_task_count

# The struct fields of each daily element in a sequence.
DAY_FIELDS = ("obs_date", "hy_oas", *MODEL_FEATURES)

_MODELS_PER_BUNDLE = 16
_TASKS_PER_CORE = 3


def summary_aggregates() -> list[Column]:
    """Return aggregates for the first date, last date and length of a market's sequence."""
    return [
        F.min("obs_date").alias("train_start"),
        F.max("obs_date").alias("train_end"),
        count("*").alias("n_obs"),
    ]


def pack_sequences(mart: DataFrame, *aggregates: Column) -> DataFrame:
    """Collect each market's rows into a date-sorted `days` array, along with any extra aggregates."""
    days = sort_array(collect_list(struct(*DAY_FIELDS)))
    return mart.groupBy("market_id").agg(days.alias("days"), *aggregates)


def prevent_broadcast(sequences: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's broadcast size estimate ignores array lengths."""
    return sequences.hint("merge")


def spread(bundles: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition bundles across many tasks. They are small in bytes, so Spark would use too few.

    Hash partitioning on exact keys sends a bundle to the same partition after an executor loss.
    Round-robin partitioning may not, if a recomputed mean differs in its last bit.
    """
    return bundles.repartition(
        get_task_count(bundles.sparkSession, _TASKS_PER_CORE), *keys
    )


def bundle_with_sequences(
    models: DataFrame,
    sequences: DataFrame,
    keys: Sequence[ColumnOrName],
    number: str,
    *fields: str,
) -> DataFrame:
    """Group `models` into small bundles, join each to its market's `days`, and repartition.

    Models must be unique by `keys` and the `number` column, which bounds the bundle size. A market
    with many models is split into many bundles.
    """
    grouped = models.groupBy(
        *keys, floor(col(number) / _MODELS_PER_BUNDLE).alias("_bundle")
    )
    bundles = grouped.agg(
        sort_array(collect_list(struct(number, *fields))).alias("models")
    )
    joined = lookup_join(
        bundles, prevent_broadcast(sequences.select("market_id", "days")), ["market_id"]
    )
    return spread(joined, *exclude_names(bundles.columns, ["models"])).drop("_bundle")


def build_scaled_matrix(
    days: pa.StructArray,
    scaler: Mapping[str, list],
    features: Sequence[str] = MODEL_FEATURES,
) -> np.ndarray:
    """Build the T x d observation matrix, standardized with `scaler_mean` and `scaler_scale`."""
    values = np.column_stack([days.field(name).to_numpy() for name in features])
    return (values - scaler["scaler_mean"]) / scaler["scaler_scale"]


def to_arrow(values: pa.Array | np.ndarray | Mapping[str, np.ndarray]) -> pa.Array:
    """Convert an array (rows on the first axis) to an Arrow column, or a mapping of them to a struct."""
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [to_arrow(v) for v in values.values()], list(values)
        )
    if not isinstance(values, np.ndarray):
        return values
    column = pa.array(values.ravel())
    for size in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, size, np.int32), column
        )
    return column


def map_sequences(
    sequences: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Flat-map each row with `func(days, **inputs)`, which returns columns matching `output_ddl`.

    `inputs` holds the row's `input_cols`. Its remaining columns are repeated on every output row.
    """
    return map_sequence_batches(
        sequences,
        lambda rows: (func(d, **kw) for d, kw in rows),
        input_cols,
        output_ddl,
    )


def map_sequence_batches(
    sequences: DataFrame,
    func: Callable[[list], Iterable],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Batched `map_sequences`: `func` takes a list of (days, inputs) pairs and returns one result each."""
    input_cols = list(input_cols)
    passthrough_fields = [
        field for field in sequences.schema if field.name not in ("days", *input_cols)
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(passthrough_cols)
            rows = zip(
                (days.values for days in batch["days"]),
                batch.select(input_cols).to_pylist(),
            )
            for index, columns in enumerate(func(list(rows))):
                output_arrays = list(map(to_arrow, columns))
                repeated = passthrough.take(np.full(len(output_arrays[0]), index))
                yield pa.record_batch(
                    [*repeated.columns, *output_arrays], schema=arrow_schema
                )

    return sequences.mapInArrow(process_batches, schema)
