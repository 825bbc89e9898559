"""Incrementally update the mart from newly appended rows, without scanning the full history.

Two state tables, bucketed by market, are read instead of the history. `streamed_levels` holds the
latest records from each append in wide format, and `streamed_spines` holds each market's spine row
count per month. Features look back a fixed number of spine rows, so those counts determine how far
back to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, trunc, when

from tidemark.series import features, staging
from tidemark.series.features import MART_LEVELS, WARM_UP_ROWS
from tidemark.session import run_concurrently
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import Table
from tidemark.sources.warehouse import Warehouse


def append_and_catch_up(
    warehouse: Warehouse, observations: DataFrame, batch: str
) -> None:
    """Append a batch to the history exactly once and update the mart to match a full rebuild.

    Each affected market is rewritten from its earliest affected date onward, however old. This
    handles revisions, late-arriving data, nulls that clear a value and shifts in the end of the
    warm-up period. Writes are labelled with the history version, so the full history is scanned
    only on the first run or after another writer has changed it. Every step is idempotent.
    """
    history = warehouse.table("series_history")
    mart = warehouse.table("regime_feature_mart")
    levels = warehouse.table("streamed_levels")
    spines = warehouse.table("streamed_spines")
    appended_df = history.append_once(observations, batch)
    *_, prev_version, version = [
        "0",
        *(str(commit.number) for commit in history.commits()[-2:]),
    ]
    if mart.has_label(version) and spines.has_label(version):
        return
    if history.commits()[-1].label != batch or not all(
        t.has_label(prev_version) for t in (mart, spines)
    ):
        aligned_df = staging.merge_aligned_revisions(
            levels.overwrite(_get_latest_aligned_records(history.read())), MART_LEVELS
        )
        run_concurrently(
            warehouse.spark,
            lambda: spines.overwrite(_count_spine_rows(aligned_df), version),
            lambda: mart.overwrite(features.build_feature_vectors(aligned_df), version),
        )
        return

    new_levels_df = levels.append_once(
        _get_latest_aligned_records(appended_df), version
    )
    aligned_df = materialize(
        get_rows_to_rebuild(new_levels_df, levels, spines), "stretches"
    )
    monthly_counts_df = _count_spine_rows(
        aligned_df.filter("obs_date >= trunc(since, 'month')")
    )
    flagged_df = aligned_df.withColumn("is_touched", expr("obs_date >= since"))
    affected_keys_df = flagged_df.filter("is_touched").select("market_id", "obs_date")
    rebuilt_df = features.build_feature_vectors(flagged_df, "is_touched")
    run_concurrently(
        warehouse.spark,
        lambda: spines.replace(monthly_counts_df, label=version),
        lambda: mart.replace(rebuilt_df, affected_keys_df, version),
    )


def get_rows_to_rebuild(
    new_levels_df: DataFrame, levels: Table, spines: Table
) -> DataFrame:
    """Return each affected market's aligned series from `since` on, plus a full warm-up lookback."""
    affected_df = new_levels_df.groupBy("market_id").agg(
        F.min("obs_date").alias("since")
    )
    monthly_counts_df = spines.read(near=affected_df).join(affected_df, "market_id")
    prior_month_rows = when(col("obs_date") < trunc("since", "month"), col("n_rows"))
    desc_window = Window.partitionBy("market_id").orderBy(desc("obs_date"))
    rows_between = F.sum(prior_month_rows).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = monthly_counts_df.withColumn(
        "in_between", coalesce(rows_between, lit(0))
    )
    required_months_df = cumulative_df.filter(col("in_between") < WARM_UP_ROWS).select(
        "market_id", "obs_date"
    )

    ranges_df = required_months_df.union(
        new_levels_df.select(required_months_df.columns)
    ).groupBy("market_id")
    ranges_df = ranges_df.agg(
        F.min("obs_date").alias("first"), F.max("obs_date").alias("last")
    )
    ranges_df = materialize(ranges_df.join(affected_df, "market_id"), "spans")
    years_sql = (
        "explode(sequence(trunc(first, 'year'), last, interval 1 year)) as obs_date"
    )
    candidates_df = levels.read(near=ranges_df.selectExpr("market_id", years_sql))
    in_range_df = candidates_df.join(ranges_df, "market_id").filter("obs_date >= first")
    return staging.merge_aligned_revisions(
        in_range_df, MART_LEVELS, F.min("since").alias("since")
    )


def _get_latest_aligned_records(history_df: DataFrame) -> DataFrame:
    return staging.align_revisions(history_df.dropna(subset="obs_date"), MART_LEVELS)


def _count_spine_rows(aligned_df: DataFrame) -> DataFrame:
    by_month = aligned_df.groupBy(
        "market_id", trunc("obs_date", "month").alias("obs_date")
    )
    return by_month.agg(count("hy_oas").alias("n_rows"))
