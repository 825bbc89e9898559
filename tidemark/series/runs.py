"""Incremental loads and audit logging. A run is all pulls of one market with one `pulled_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tidemark.functions.arithmetic import zero_if_null
from tidemark.functions.dates import format_compact_timestamp
from tidemark.operators.joins import lookup_join
from tidemark.series.history import SERIES_KEY
from tidemark.series.pulls import PASSED, RUN_KEY

SUCCESS, FAILED = "success", "failed"
VALIDATION_FAILURE = "gate"


def compute_run_outcomes(validation_results: DataFrame, faults: DataFrame) -> DataFrame:
    """Compute the `status` and `error_message` of each run.

    Any delivery fault or invalid pull fails the whole run. `failure` holds the fault type, or
    `gate` if the run only failed validation.
    """
    validation_message = format_string(
        "%s: %s (%d malformed lines; of %d days %d missing and %d negative)",
        "series_name",
        "verdict",
        "n_malformed",
        "n_rows",
        "n_missing",
        "n_negative",
    )
    pull_results = validation_results.select(
        *RUN_KEY, when(col("verdict") != PASSED, validation_message).alias("finding")
    )
    all_results = pull_results.unionByName(faults, allowMissingColumns=True)
    error_message = coalesce(F.min("complaint"), F.min("finding"))
    fault_type = min_by("fault", "complaint")
    return all_results.groupBy(RUN_KEY).agg(
        when(error_message.isNull(), SUCCESS).otherwise(FAILED).alias("status"),
        error_message.alias("error_message"),
        when(
            error_message.isNotNull(), coalesce(fault_type, lit(VALIDATION_FAILURE))
        ).alias("failure"),
    )


def markets_with_failed_last_run(outcomes: DataFrame) -> DataFrame:
    """Return the markets whose most recent run failed, leaving their latest data missing."""
    latest_runs = outcomes.groupBy("market_id").agg(
        max_by(col("status") == FAILED, "pulled_at").alias("failed")
    )
    return latest_runs.filter("failed").select("market_id")


def select_new_observations(
    observations: DataFrame, outcomes: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Return the rows that loading the successful runs sequentially would append to the history.

    A run loads only dates after its series' high-water mark, then advances the mark. All runs are
    processed at once: each date is loaded from the first run that contains it, unless an earlier
    run already contained a later date. Repeated pulls are deduplicated first, so the window sees
    one row per date.
    """
    obs_date = col("obs_date")
    first_pulled_at = col("first.pulled_at")
    on_or_after_window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy(obs_date.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        observations.join(
            outcomes.filter(col("status") == FAILED), RUN_KEY, "left_anti"
        )
        .groupBy(*SERIES_KEY, obs_date)
        .agg(F.min(struct("pulled_at", "series_id", "obs_value")).alias("first"))
        .join(high_water_marks, SERIES_KEY, "left")
        .filter(col("loaded_through").isNull() | (obs_date > col("loaded_through")))
        .withColumn(
            "on_time",
            first_pulled_at == F.min(first_pulled_at).over(on_or_after_window),
        )
        .filter("on_time")
        .select(
            "market_id",
            obs_date,
            "series_name",
            "first.series_id",
            "first.obs_value",
            first_pulled_at.alias("ingested_at"),
        )
    )


def build_audit_rows(
    outcomes: DataFrame, appended: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one audit log row per run, with the count and date range of the appended rows."""
    load_stats = appended.groupBy(
        "market_id", col("ingested_at").alias("pulled_at")
    ).agg(
        count("*").alias("rows_inserted"),
        F.min("obs_date").alias("min_date"),
        F.max("obs_date").alias("max_date"),
    )
    series_counts = catalog.groupBy("market_id").agg(count("*").alias("series_pulled"))
    return lookup_join(
        outcomes.join(load_stats, RUN_KEY, "left"), series_counts, ["market_id"]
    ).select(
        "market_id",
        format_compact_timestamp("pulled_at").alias("run_id"),
        col("pulled_at").alias("run_at"),
        "series_pulled",
        zero_if_null("rows_inserted").alias("rows_inserted"),
        "min_date",
        "max_date",
        "status",
        "error_message",
    )
