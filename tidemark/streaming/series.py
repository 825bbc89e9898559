"""Streams that keep the observation history and its derived tables up to date.

Streams that accept arbitrarily late data have unbounded state. That state is kept in a table
bucketed by key and sorted by date, so each micro-batch reads only the buckets and dates it needs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.joins import lookup_join
from tidemark.plans.catch_up import append_and_catch_up
from tidemark.plans.ingest import ingest
from tidemark.series import quotes, staging
from tidemark.series.pulls import PullRules
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.batches import (
    StreamConfig,
    start_foreach_batch,
    build_date_range_filter,
)


def ingest_pulls(
    warehouse: Warehouse,
    lines: DataFrame,
    schedule: StreamConfig,
    rules: PullRules = PullRules(),
) -> StreamingQuery:
    """Validate, append and log landed runs.

    All files of a run must land together. Lines that arrive after the run was logged are written to
    `rejected_lines` instead of being loaded, and a failure with that reason is logged for the run.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not warehouse.table("ingestion_log").has_label(label):
            ingest(warehouse, batch_df, rules, label)

    return start_foreach_batch(lines, process_batch, schedule)


def maintain_staged_series(
    warehouse: Warehouse, observations: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Keep `staged_series` up to date as loads and revisions arrive in any order.

    The latest revisions are stored, with null ones acting as tombstones, so that an older load
    can't restore a deleted date. A batch writes only the dates whose latest revision it changes.
    """
    revisions_table = warehouse.table("streamed_revisions").create()
    staged_table = warehouse.table("staged_series").create()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if staged_table.has_label(label):
            return
        existing_df = revisions_table.read(near=batch_df).filter(
            build_date_range_filter(batch_df)
        )
        changes_df = revisions_table.append_once(
            staging.find_newer_revisions(batch_df, existing_df), label
        )
        staged_table.replace(
            staging.drop_null_revisions(changes_df),
            changes_df.filter("supersedes"),
            label,
        )

    return start_foreach_batch(warehouse.keyed(observations), process_batch, schedule)


def maintain_daily_means(
    warehouse: Warehouse, deliveries: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Keep `daily_quotes` up to date, handling late, duplicate and corrected quotes.

    Each batch recomputes the mean of every affected day from all quotes stored for that day.
    """
    quotes_table = warehouse.table("streamed_quotes").create()
    daily_table = warehouse.table("daily_quotes").create()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if daily_table.has_label(label):
            return
        latest_df = quotes.get_latest_quotes(batch_df).select("*", quotes.quote_day())
        appended_df = quotes_table.append_once(latest_df, label)
        join_keys = ["series_id", "obs_date"]
        candidates_df = quotes_table.read(near=appended_df).filter(
            build_date_range_filter(appended_df)
        )
        affected_df = lookup_join(
            candidates_df, appended_df.select(join_keys).distinct(), join_keys
        )
        daily_table.replace(quotes.daily_means(affected_df), label=label)

    return start_foreach_batch(deliveries, process_batch, schedule)


def maintain_feature_mart(
    warehouse: Warehouse, observations: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Append incoming observations to the history and update the mart to match a full rebuild."""
    warehouse.table("series_history").create()
    warehouse.table("regime_feature_mart").create()
    process_batch = partial(append_and_catch_up, warehouse)
    return start_foreach_batch(warehouse.keyed(observations), process_batch, schedule)
