"""Deduplicate the append-only history to one value per market, series and date.

The most recently ingested revision is kept, with ties broken by highest value, nulls last. Null
values are dropped only after deduplication, so a newer null removes its date from the series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tidemark.schemas import SERIES_NAMES
from tidemark.series.history import SERIES_KEY


def _revision_struct(*tiebreakers: str) -> Column:
    """Build a struct whose maximum is the latest revision.

    Aggregating with `max` lets partial aggregation deduplicate reloads before the shuffle.
    """
    return struct("ingested_at", "obs_value", *tiebreakers)


def _sort_hint() -> Column:
    """Return a redundant leading grouping key that cuts aggregation time by a third.

    Spark uses a sort-based aggregate here, and has to fetch whole rows whenever the first key ties.
    """
    return expr("shiftleft(bigint(market_id), 20) ^ unix_date(obs_date)").alias("_hint")


def get_latest_revisions(
    history: DataFrame, series_names: Sequence[str] = SERIES_NAMES
) -> DataFrame:
    """Return the latest revision for each market, series and date, including null values."""
    return (
        history.filter(col("series_name").isin(*series_names))
        .groupBy(_sort_hint(), *SERIES_KEY, "obs_date")
        .agg(F.max(_revision_struct()).alias("winner"))
        .select(*SERIES_KEY, "obs_date", "winner.obs_value", "winner.ingested_at")
    )


def find_newer_revisions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest `incoming` revisions that outrank every `existing` one for their date.

    `supersedes` is true if the date already had a revision.
    """
    key_cols = [*SERIES_KEY, "obs_date"]
    revision_cols = [*key_cols, "obs_value", "ingested_at"]
    existing_revisions = existing.select(*revision_cols, lit(True).alias("known"))
    incoming_revisions = incoming.filter(col("series_name").isin(*SERIES_NAMES)).select(
        *revision_cols, lit(False)
    )
    return (
        existing_revisions.union(incoming_revisions)
        .groupBy(_sort_hint(), *key_cols)
        .agg(
            F.max(_revision_struct("known")).alias("winner"),
            F.max("known").alias("supersedes"),
        )
        .filter(~col("winner.known"))
        .select(*key_cols, "winner.obs_value", "winner.ingested_at", "supersedes")
    )


def drop_null_revisions(revisions: DataFrame) -> DataFrame:
    """Drop null values from `get_latest_revisions`. No calendar or gap filling is applied."""
    return revisions.filter(col("obs_value").isNotNull()).drop("ingested_at")


def staged_series(
    history: DataFrame, series_names: Sequence[str] = SERIES_NAMES
) -> DataFrame:
    """Return one row per market, series and date whose latest revision is not null."""
    return drop_null_revisions(get_latest_revisions(history, series_names))


def _aggregate_by_day(df: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        df.groupBy(_sort_hint(), "market_id", "obs_date").agg(*aggregates).drop("_hint")
    )


def _latest_revision_agg(series_name: str) -> Column:
    return F.max(when(col("series_name") == series_name, _revision_struct()))


def align_series(
    history: DataFrame,
    series_names: Sequence[str] = SERIES_NAMES,
    tallies: Sequence[Column] = (),
) -> DataFrame:
    """Pivot the staged series to one row per market and stored date, with one column per series.

    A single scan and aggregation replace staging each series and joining them all by date.
    `tallies` are additional aggregates computed in the same pass, over the rows of every series.
    """
    df = history if tallies else history.filter(col("series_name").isin(*series_names))
    return _aggregate_by_day(
        df,
        *(_latest_revision_agg(name)["obs_value"].alias(name) for name in series_names),
        *tallies,
    )


def align_revisions(history: DataFrame, series_names: Sequence[str]) -> DataFrame:
    """Pivot like `align_series`, but keep `ingested_at` so later loads can be merged in."""
    df = history.filter(col("series_name").isin(*series_names))
    return _aggregate_by_day(
        df, *(_latest_revision_agg(name).alias(name) for name in series_names)
    )


def merge_aligned_revisions(
    revisions: DataFrame, series_names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge partial `align_revisions` results into the `align_series` output for the full history."""
    return _aggregate_by_day(
        revisions,
        *(F.max(name)["obs_value"].alias(name) for name in series_names),
        *aggregates,
    )


def select_series(aligned: DataFrame, series_name: str) -> DataFrame:
    """Select the non-null rows of one series from `align_series`, keeping its column name."""
    return aligned.select("market_id", "obs_date", series_name).filter(
        col(series_name).isNotNull()
    )
