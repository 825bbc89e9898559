"""High-water marks, date coverage and backfills for the stored series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer

from tidemark.functions.arithmetic import null_if_nan
from tidemark.functions.dates import datetime_literal

SERIES_KEY = ["market_id", "series_name"]

# The two credit spreads, and the first date for which the provider has them.
SPREADS = ("hy_oas", "ig_oas")
ARCHIVE_START = date(1996, 1, 1)


def get_high_water_marks(history: DataFrame) -> DataFrame:
    """Return each series' latest stored date as `loaded_through`, counting null-valued rows."""
    return history.groupBy(SERIES_KEY).agg(F.max("obs_date").alias("loaded_through"))


def coverage(history: DataFrame) -> DataFrame:
    """Return the date range and row count of each series, including revisions and duplicates."""
    return history.groupBy(SERIES_KEY).agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        count("*").alias("n_rows"),
    )


def merge_coverage(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `coverage` results into the coverage of their combined rows."""
    date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return (
        left.unionByName(right)
        .groupBy(SERIES_KEY)
        .agg(*date_bounds, F.sum("n_rows").alias("n_rows"))
    )


def high_water_marks_from_coverage(series_coverage: DataFrame) -> DataFrame:
    """Derive the output of `get_high_water_marks` from a `coverage` result."""
    return series_coverage.select(*SERIES_KEY, col("last_date").alias("loaded_through"))


def select_backfill_pulls(
    archive: DataFrame, catalog: DataFrame, series_names: Sequence[str] = SPREADS
) -> DataFrame:
    """Select the archive pulls catalogued under `series_names`, to replace the stored series."""
    selected_series = catalog.filter(col("series_name").isin(*series_names))
    return archive.join(selected_series.select("series_id", *SERIES_KEY), "series_id")


def build_backfill_rows(pulls: DataFrame, start: date = ARCHIVE_START) -> DataFrame:
    """Explode the output of `select_backfill_pulls` into history rows.

    Observations dated before `start` or with a null or NaN value are dropped.
    """
    return (
        pulls.select("*", inline_outer("observations"))
        .filter(col("obs_date") >= datetime_literal(start))
        .filter(null_if_nan("obs_value").isNotNull())
        .select(
            "market_id",
            "obs_date",
            "series_name",
            "series_id",
            "obs_value",
            col("pulled_at").alias("ingested_at"),
        )
    )
