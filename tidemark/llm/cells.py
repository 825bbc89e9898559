"""Hierarchical partitioning of vectors into bounded-size cells, using executor-fitted centroids.

Oversized cells are split recursively, each by a model that one task fits on a bounded sample of the
cell. Models are stored as DataFrame rows and cogrouped with their cells' vectors in a shuffle. They
are never broadcast or collected, so the number of cells can scale with the data.

Input rows have `vec_id`, `vector`, its `length`, a pseudorandom `draw` and their `cell`.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    least,
    lit,
    pmod,
    posexplode,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.columns import exclude_names
from tidemark.llm import vectors
from tidemark.llm.frames import with_bitmap_flag
from tidemark.operators.joins import lookup_join
from tidemark.operators.unions import union_all
from tidemark.session import get_task_count
from tidemark.sources.scratch import materialize

Model = dict[str, np.ndarray]

# Target limits on the rows and vector elements processed by each replica of a model.
_PART_ROWS, _PART_VALUES = 1 << 12, 1 << 22


class CellPartitioning(NamedTuple):
    """The rows assigned to leaf cells (`leaves`), and each level's `cell` and `model` (`levels`).

    A leaf row's `skipped` lists the cells it was also assigned to that precede this one. If no model
    could split an oversized cell, `overflow` holds the cell's row count on each of its rows.
    """

    leaves: DataFrame
    levels: list[DataFrame]


def deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `vec_id`, keeping the smallest id and a `copies` count.

    Only vectors whose `draw` may be duplicated are shuffled.
    """
    duplicate_draws = materialize(
        rows.groupBy("draw").count().where("count > 1").select("draw"), "repeats"
    )
    flagged = with_bitmap_flag(rows, col("draw"), duplicate_draws, "repeated")
    by_value = flagged.where("repeated").groupBy(
        exclude_names(rows.columns, ["vec_id"])
    )
    deduplicated = by_value.agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    unique_rows = flagged.where("not repeated").selectExpr(
        *rows.columns, "1L as copies"
    )
    return unique_rows.unionByName(materialize(deduplicated, "repeated-vectors"))


def divide(
    rows: DataFrame,
    most_rows: Column,
    sample_rows: Column,
    fit: Callable[[np.ndarray, int], Model | None],
    choose: Callable[[np.ndarray, Model], pa.Array],
) -> CellPartitioning:
    """Recursively split cells until each has at most `most_rows` rows or `fit` cannot split it.

    `most_rows` and `sample_rows` may reference a cell's `rows` and `length` columns. `fit` receives
    about `sample_rows` of the cell's vectors in random order, and the cell's total row count.
    `choose` returns each vector's child indices in ascending order.
    """
    rows = rows.withColumn("skipped", array().cast("array<long>"))
    leaves = []
    levels = []
    while True:
        cell_sizes = rows.groupBy("cell", "length").agg(count("*").alias("rows"))
        oversized = materialize(
            cell_sizes.where(col("rows") > most_rows), "heavy-cells"
        )
        if oversized.isEmpty():
            leaves.append(rows.withColumn("overflow", lit(None).cast("long")))
            return CellPartitioning(union_all(leaves), levels)
        sample_rates = oversized.select(
            "cell", "rows", (sample_rows / col("rows")).alias("share")
        )
        levels.append(_fit_cell_models(lookup_join(rows, sample_rates, ["cell"]), fit))
        unsplit = lookup_join(rows, levels[-1].select("cell"), ["cell"], "left_anti")
        leaves.append(
            lookup_join(
                unsplit,
                oversized.selectExpr("cell", "rows as overflow"),
                ["cell"],
                "left",
            )
        )

        added_ddl = "children array<long>"
        assigned = apply_cell_models(
            rows, oversized, levels[-1], lambda *args: [choose(*args)], added_ddl
        )
        child_ids = transform("children", child_cell)
        child_rows = assigned.withColumn("children", child_ids).drop("cell")
        child_rows = child_rows.select(
            "*", posexplode("children").alias("place", "cell")
        )
        skipped = concat("skipped", F.slice("children", 1, col("place")))
        rows = child_rows.withColumn("skipped", skipped).select(rows.columns)


def child_cell(number: Column) -> Column:
    return xxhash64("cell", number.cast("long"))


def apply_cell_models(
    rows: DataFrame,
    cell_sizes: DataFrame,
    models: DataFrame,
    apply_fn: Callable[[np.ndarray, Model], list[pa.Array]],
    added_ddl: str,
    part_rows: int = _PART_ROWS,
) -> DataFrame:
    """Append the columns from `apply_fn` to the rows of cells with a model, and write to scratch.

    `cell_sizes` has each cell's `rows` and `length`, used to salt large cells across many tasks.
    """
    rows_per_part = least(lit(part_rows), ceil(_PART_VALUES / col("length")))
    part_counts = cell_sizes.select(
        "cell", ceil(col("rows") / rows_per_part).alias("parts")
    )
    model_replicas = models.join(part_counts, "cell").selectExpr(
        "cell", "explode(sequence(0, parts - 1)) as part", "model"
    )
    salted = lookup_join(rows, part_counts, ["cell"]).withColumn(
        "part", pmod("draw", "parts")
    )
    schema = StructType([*rows.schema, *StructType.fromDDL(added_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    input_cols = rows.columns

    def apply_model(group: pa.Table, replica: pa.Table) -> pa.Table:
        if not len(group) or not len(replica):
            return arrow_schema.empty_table()
        columns = apply_fn(
            vectors.to_matrix(group["vector"]), from_bytes(replica["model"][0].as_py())
        )
        return pa.table(
            [*group.select(input_cols).columns, *columns], schema=arrow_schema
        )

    num_tasks = get_task_count(rows.sparkSession)
    keys = ["cell", "part"]
    left, right = (
        df.repartition(num_tasks, *keys).groupBy(*keys)
        for df in (salted, model_replicas)
    )
    return materialize(left.cogroup(right).applyInArrow(apply_model, schema), "placed")


def to_bytes(model: Model) -> bytes:
    np.savez(buffer := io.BytesIO(), **model)
    return buffer.getvalue()


def from_bytes(data: bytes) -> Model:
    return dict(np.load(io.BytesIO(data)))


def _fit_cell_models(
    rows: DataFrame, fit: Callable[[np.ndarray, int], Model | None]
) -> DataFrame:
    sample_key = pmod(xxhash64("cell", "draw"), lit(1 << 53)) / 2.0**53
    sample = rows.select(
        "cell", "vector", "rows", sample_key.alias("lot"), "share"
    ).where("lot < share")

    def fit_cell(group: pa.Table) -> pa.Table:
        model = fit(
            vectors.to_matrix(group.sort_by("lot")["vector"]), group["rows"][0].as_py()
        )
        serialized = pa.array([to_bytes(model)] if model else [], pa.binary())
        return pa.table({"cell": group["cell"][: len(serialized)], "model": serialized})

    by_cell = sample.repartition(get_task_count(rows.sparkSession), "cell").groupBy(
        "cell"
    )
    return materialize(
        by_cell.applyInArrow(fit_cell, "cell long, model binary"), "cell-models"
    )
