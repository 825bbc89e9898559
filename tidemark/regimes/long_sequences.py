"""Exact HMM decoding for sequences that are too long for a single task.

All sequences are concatenated in key order into one Markov chain that resets at the start of each
sequence. The chain is split into equal-sized blocks, so key skew doesn't matter:

1. Reduce each block to a summary: a single step matrix.
2. Recursively decode the much shorter chain of summaries to get the boundary conditions at both
   ends of each block.
3. Decode each block given its boundary conditions.

No task ever holds more than one block, and each level is `block_rows` times smaller than the last.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tidemark.operators.ordered import (
    BLOCK_COL,
    BLOCK_ROWS,
    POSITION_COL,
    block_index,
    number_rows,
)
from tidemark.operators.scaling import scaler_aggregates
from tidemark.operators.spines import repeat_rows
from tidemark.regimes import chain, gaussian
from tidemark.regimes.sequences import to_arrow
from tidemark.sources.scratch import materialize

# A block's boundary conditions: the log state weights given all preceding and all following rows,
# and the entry and exit states of the Viterbi path. These are null at the ends of the chain.
_BOUNDARY_SCHEMA = f"{BLOCK_COL} bigint, before array<double>, after array<double>, enters int, leaves int"
_SUMMARY_SCHEMA = (
    f"{POSITION_COL} bigint, all_paths array<double>, best_paths array<double>"
)


class _BlockSteps(NamedTuple):
    """A block's log step matrices in time order, for forward-backward and for Viterbi."""

    all_paths: np.ndarray
    best_paths: np.ndarray


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


def _steps_from_rows(
    rows: pa.Table, keys: pa.Table, model: gaussian.Hmm, columns: list[str]
) -> _BlockSteps:
    """Build step matrices for a block of rows; `keys` holds each key's start position and scaler."""
    keys = keys.sort_by("start")
    positions = rows[POSITION_COL].to_numpy()
    starts = keys["start"].to_numpy()
    key_idx = np.searchsorted(starts, positions, "right") - 1
    values = np.column_stack([rows[name].to_numpy() for name in columns])
    scaled = (values - _to_matrix(keys["scaler_mean"])[key_idx]) / _to_matrix(
        keys["scaler_scale"]
    )[key_idx]
    steps = gaussian.build_log_steps(
        model, scaled, np.flatnonzero(positions == starts[key_idx])
    )
    return _BlockSteps(steps, steps.copy())


def _steps_from_summaries(summaries: pa.Table) -> _BlockSteps:
    """Build step matrices from a group of block summaries."""
    flat_steps = [_to_matrix(summaries[name]).T for name in _BlockSteps._fields]
    n_states = round(len(flat_steps[0]) ** 0.5)
    return _BlockSteps(
        *(steps.reshape(n_states, n_states, -1).copy() for steps in flat_steps)
    )


def _summarize_block(block: pa.Table, steps: _BlockSteps) -> pa.Table:
    reduced = chain.reduce_steps(steps.all_paths), chain.reduce_steps(
        steps.best_paths, np.max
    )
    columns = [to_arrow((step - step.max()).reshape(1, -1)) for step in reduced]
    return pa.table(
        [block[BLOCK_COL][:1], *columns], [POSITION_COL, *_BlockSteps._fields]
    )


def _decode_block(
    steps: _BlockSteps, boundary: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's forward weights, backward weights and Viterbi path, given its boundaries."""
    state_mask = chain.log(np.eye(len(steps.all_paths)))
    if boundary["before"] is not None:
        steps.all_paths[:, :, 0] += np.array(boundary["before"])[:, None]
        steps.best_paths[:, :, 0] += state_mask[boundary["enters"]][:, None]
    if boundary["after"] is not None:
        steps.all_paths[:, :, -1] += boundary["after"]
        steps.best_paths[:, :, -1] += state_mask[boundary["leaves"]]
    return *chain.forward_backward(steps.all_paths), chain.viterbi_path(
        steps.best_paths
    )


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    return _summarize_block(
        summaries, _steps_from_summaries(summaries.sort_by(POSITION_COL))
    )


def _compute_inner_boundaries(summaries: pa.Table, outer: pa.Table) -> pa.Table:
    """Derive the boundary conditions of each summarized block from those of its parent block."""
    summaries = summaries.sort_by(POSITION_COL)
    boundary = outer.to_pylist()[0]
    forward, backward, path = _decode_block(_steps_from_summaries(summaries), boundary)
    before = [boundary["before"], *(forward - forward.max(0)).T[:-1].tolist()]
    after = [*backward.T[:-1].tolist(), boundary["after"]]
    return pa.table(
        {
            BLOCK_COL: summaries[POSITION_COL],
            "before": pa.array(before, pa.list_(pa.float64())),
            "after": pa.array(after, pa.list_(pa.float64())),
            "enters": pa.array([boundary["enters"], *path[:-1].tolist()], pa.int32()),
            "leaves": path.astype(np.int32),
        }
    )


def _cogroup_by_block(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    return (
        left.groupBy(BLOCK_COL)
        .cogroup(right.groupBy(BLOCK_COL))
        .applyInArrow(func, schema)
    )


def _compute_boundaries(
    summaries: DataFrame, n_blocks: int, block_rows: int
) -> DataFrame:
    """Recursively compute boundary conditions for `n_blocks` consecutive blocks from their summaries."""
    if n_blocks <= 1:
        null_cols = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(_BOUNDARY_SCHEMA)
        }
        root_block = summaries.sparkSession.range(1, numPartitions=1)
        return root_block.withColumns(null_cols | {BLOCK_COL: col("id")}).drop("id")
    if n_blocks > block_rows:
        summaries = materialize(summaries, "collapsed-blocks")
    blocks = summaries.withColumn(BLOCK_COL, block_index(block_rows))
    parent_summaries = blocks.groupBy(BLOCK_COL).applyInArrow(
        _merge_summaries, _SUMMARY_SCHEMA
    )
    outer = _compute_boundaries(
        parent_summaries, math.ceil(n_blocks / block_rows), block_rows
    )
    return _cogroup_by_block(blocks, outer, _compute_inner_boundaries, _BOUNDARY_SCHEMA)


def decode_long_sequences(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    model: gaussian.Hmm,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `regime_state` and `state_probs` to `rows`, which must be unique by `keys` and `order_col`.

    The feature `columns` must be non-null. They are standardized per key before decoding.
    """
    if block_rows < 2:
        raise ValueError("A block must hold at least two rows")
    numbered, n_rows = number_rows(rows, [*keys, order_col])
    blocks = numbered.withColumn(BLOCK_COL, block_index(block_rows))
    key_stats = blocks.groupBy(*keys).agg(
        F.min(POSITION_COL).alias("start"),
        F.min(BLOCK_COL).alias("first_block"),
        (F.max(BLOCK_COL) - F.min(BLOCK_COL) + 1).alias("n_blocks"),
        *scaler_aggregates(columns),
    )
    keys_by_block = repeat_rows(key_stats, ["start"], col("n_blocks"), "nth").select(
        (col("first_block") + col("nth")).alias(BLOCK_COL),
        "start",
        "scaler_mean",
        "scaler_scale",
    )
    build_steps = partial(_steps_from_rows, model=model, columns=list(columns))
    input_cols = rows.columns

    def summarize(block: pa.Table, block_keys: pa.Table) -> pa.Table:
        return _summarize_block(
            block, build_steps(block.sort_by(POSITION_COL), block_keys)
        )

    def decode(block: pa.Table, block_keys: pa.Table) -> pa.Table:
        block = block.sort_by(POSITION_COL)
        forward, backward, path = _decode_block(
            build_steps(block, block_keys), block_keys[:1].to_pylist()[0]
        )
        return (
            block.select(input_cols)
            .append_column("regime_state", pa.array(path, pa.int32()))
            .append_column("state_probs", to_arrow(chain.softmax(forward + backward).T))
        )

    observations = blocks.select(BLOCK_COL, POSITION_COL, *columns)
    summaries = _cogroup_by_block(
        observations, keys_by_block, summarize, _SUMMARY_SCHEMA
    )
    boundaries = _compute_boundaries(
        summaries, math.ceil(n_rows / block_rows), block_rows
    )
    decoded_fields = StructType.fromDDL("regime_state int, state_probs array<double>")
    schema = StructType([*rows.schema, *decoded_fields])
    return _cogroup_by_block(
        blocks, keys_by_block.join(boundaries, BLOCK_COL), decode, schema
    )
