"""Find linked rows within groups of any size, without materializing all pairs in a group.

A task processes at most two blocks of a group together and emits at most one link per row. The
result is a spanning forest with the same connected components as the full set of links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidemark.llm import arrays
from tidemark.operators.joins import lookup_join
from tidemark.session import get_task_count
from tidemark.sources.scratch import materialize

# Tests which pairs of row indices are linked. Within a call, a group's pairs share one left row.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from the rows' payloads and group indices.
PairPredicateFactory = Callable[[pa.Array, np.ndarray], PairPredicate]

_NUM_PIVOTS = 16


def with_group_sizes(members_df: DataFrame) -> DataFrame:
    """Add `group_rows` and `group_weight` totals for each `group`, dropping singleton groups."""
    totals = [count("*").alias("group_rows"), F.sum("weight").alias("group_weight")]
    return lookup_join(
        members_df,
        members_df.groupBy("group").agg(*totals).filter("group_rows > 1"),
        ["group"],
    )


def assign_tiles(
    members_df: DataFrame, keys: Sequence[str], is_active: Column, block_weight: int
) -> DataFrame:
    """Replicate rows into tiles so that any two rows of a group share one, unless both are inactive.

    Active and inactive rows are bucketed by their random `draw` into separate blocks, each with a
    total `weight` of about `block_weight`. A tile pairs the blocks `low` and `high`, and `block` is
    the one the row belongs to.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    counts_df = members_df.groupBy(*keys).agg(
        count_blocks(is_active).alias("actives"),
        count_blocks(~is_active).alias("others"),
        count("*").alias("rows"),
    )
    sized_df = lookup_join(
        members_df, counts_df.filter("actives > 0 and rows > 1").drop("rows"), keys
    )
    num_active = col("actives")
    num_inactive = col("others")
    block = when(is_active, pmod("draw", num_active)).otherwise(
        num_active + pmod("draw", num_inactive)
    )
    partner_blocks = sequence(
        lit(0), when(is_active, num_active + num_inactive).otherwise(num_active) - 1
    )
    paired_df = sized_df.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return paired_df.withColumns(tile_cols).drop("actives", "others", "partner")


def find_spanning_links(
    members_df: DataFrame, make_predicate: PairPredicateFactory, block_weight: int
) -> DataFrame:
    """Return `node`, `root` links that connect exactly the nodes the predicate connects in each group.

    `members_df` is the output of `with_group_sizes`. It must have a `node`, a `payload` to compare
    and a `draw`, a random number that is unique within the group.

    A group whose weight exceeds `block_weight` is split into blocks, with a few pivot rows
    replicated to every block. Rows connected to the pivots' largest component are connected to each
    other regardless of their block, so only the remaining rows need cross-block comparisons. A huge
    group of near-duplicates therefore takes linear time, while a huge group of dissimilar rows is
    still compared exhaustively.
    """
    num_blocks = ceil(col("group_weight") / block_weight)
    num_pivots = least(lit(_NUM_PIVOTS), ceil(col("group_rows") / num_blocks / 2))
    is_pivot = (num_blocks > 1) & (
        pmod(xxhash64("draw"), col("group_rows")) < num_pivots
    )
    primary_block = pmod("draw", num_blocks)
    target_blocks = when(is_pivot, sequence(lit(0), num_blocks - 1)).otherwise(
        array(primary_block)
    )
    blocks_df = members_df.withColumn("block", explode(target_blocks)).select(
        xxhash64("group", "block").alias("key"),
        *["group", "node", "draw", "weight", "payload"],
        is_pivot.alias("pivot"),
        ((num_blocks > 1) & (col("block") == primary_block)).alias("split"),
    )
    schema = "node long, root long, group long, draw long, joined boolean"
    intra_block_df = materialize(
        _link_by_key(blocks_df, _link_blocks, make_predicate, block_weight, schema),
        "links",
    )
    links_df = intra_block_df.filter("node != root").select("node", "root")
    if not intra_block_df.filter("not joined").count():
        return links_df

    status_df = intra_block_df.filter("joined is not null").select(
        "group", "draw", "joined"
    )
    split_df = materialize(
        members_df.filter(num_blocks > 1).join(status_df, ["group", "draw"]), "split"
    )
    tiles_df = assign_tiles(split_df, ["group"], ~col("joined"), block_weight).select(
        xxhash64("group", "low", "high").alias("key"),
        "node",
        "weight",
        "payload",
        "joined",
    )
    cross_block_df = _link_by_key(
        tiles_df, _link_tiles, make_predicate, block_weight, "node long, root long"
    )
    return links_df.union(materialize(cross_block_df, "links"))


def build_spanning_forest(
    groups: np.ndarray, linked: PairPredicate, joined: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's root index, shared by all rows of a connected component within a group.

    `groups` must be sorted, and rows marked `joined` start out connected. All groups are traversed
    at once: each step compares one row per group with that group's unvisited rows.
    """
    roots = np.arange(len(groups))
    joined = np.zeros(len(groups), bool) if joined is None else joined
    frontier = roots[joined]
    unvisited = roots[~joined]
    roots[frontier] = frontier[np.searchsorted(groups[frontier], groups[frontier])]
    while len(unvisited):
        seeds = unvisited[arrays.run_offsets(groups[unvisited])[:-1]]
        current_row = np.full(groups[-1] + 1, -1)
        current_row[groups[seeds]] = seeds
        frontier = frontier[current_row[groups[frontier]] >= 0]
        current_row[groups[frontier]] = frontier
        frontier = frontier[current_row[groups[frontier]] != frontier]
        unvisited = unvisited[current_row[groups[unvisited]] != unvisited]
        left = current_row[groups[unvisited]]
        reached = linked(left, unvisited)
        roots[unvisited[reached]] = roots[left[reached]]
        frontier = np.concatenate([frontier, unvisited[reached]])
        unvisited = unvisited[~reached]
    return roots


def _link_by_key(
    rows: DataFrame,
    link_fn: Callable[[pa.RecordBatch, np.ndarray, PairPredicate], pa.RecordBatch],
    make_predicate: PairPredicateFactory,
    block_weight: int,
    schema: str,
) -> DataFrame:
    """Apply `link_fn` to the rows of each `key`, batching low-weight keys into a single call."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "key"):
            key_offsets = arrays.run_offsets(batch["key"].to_numpy())
            weight_offsets = arrays.lengths_to_offsets(batch["weight"].to_numpy())[
                key_offsets
            ]
            for key_slice in arrays.iter_slices(weight_offsets, block_weight):
                bounds = key_offsets[key_slice.start : key_slice.stop + 1]
                chunk = batch[bounds[0] : bounds[-1]]
                groups = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                yield link_fn(chunk, groups, make_predicate(chunk["payload"], groups))

    partitioned_df = rows.repartition(get_task_count(rows.sparkSession), "key")
    return partitioned_df.sortWithinPartitions("key", "node").mapInArrow(
        link_partition, schema
    )


def _link_blocks(
    rows: pa.RecordBatch, groups: np.ndarray, linked: PairPredicate
) -> pa.RecordBatch:
    roots = build_spanning_forest(groups, linked)
    pivots = np.flatnonzero(rows["pivot"])
    pivot_roots = build_spanning_forest(
        groups[pivots], lambda left, right: linked(pivots[left], pivots[right])
    )
    # All blocks of a group have the same pivots in the same order, so they pick the same component.
    by_size = pivots[
        np.argsort(-np.bincount(pivot_roots, minlength=len(pivots)), kind="stable")
    ]
    core_pivots = by_size[np.unique(groups[by_size], return_index=True)[1]]
    is_split = np.asarray(rows["split"])
    columns = {
        "node": rows["node"],
        "root": rows["node"].take(roots),
        "group": pa.array(rows["group"].to_numpy(), mask=~is_split),
        "draw": pa.array(rows["draw"].to_numpy(), mask=~is_split),
        "joined": pa.array(np.isin(roots, roots[core_pivots]), mask=~is_split),
    }
    return pa.record_batch(columns).filter(is_split | (roots != np.arange(len(rows))))


def _link_tiles(
    rows: pa.RecordBatch, groups: np.ndarray, linked: PairPredicate
) -> pa.RecordBatch:
    joined = np.asarray(rows["joined"])
    roots = build_spanning_forest(groups, linked, joined)
    links = pa.record_batch({"node": rows["node"], "root": rows["node"].take(roots)})
    return links.filter(~joined & (roots != np.arange(len(rows))))
