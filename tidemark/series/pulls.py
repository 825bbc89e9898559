"""Parse and validate provider pulls. A pull is all lines of one series with one `pulled_at`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    trim,
    try_divide,
    when,
)

from tidemark.functions.columns import exclude_names
from tidemark.functions.dates import datetime_literal

PULL_KEY = ["series_id", "pulled_at"]
RUN_KEY = ["market_id", "pulled_at"]

# The provider's formats for missing values, dates and numbers.
NULL_TOKENS = ("", ".", "NaN")
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

PASSED = "passed"
BROKEN_RECORD = "broken_record"
LATE = "late"
UNREADABLE_FILE = "unreadable_file"

# Columns that are present only when the lines were read from landed files.
_SOURCE_COLUMNS = ("file", "broken_record")


@dataclass(frozen=True)
class PullRules:
    """The earliest date to load from a pull, and the rules used to validate it."""

    first_date: date = date(2005, 1, 1)
    max_missing_share: float = 0.4
    never_negative: tuple[str, ...] = ("hy_oas",)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `obs_date` and `obs_value`, recording any parse error in `problem`."""
    date_text = trim("date_text")
    value_text = trim(coalesce("value_text", lit("")))
    parsed = lines.withColumns(
        {
            # The CSV reader turns an empty ID into null. Treat it like any other unknown ID.
            "series_id": coalesce("series_id", lit("")),
            "obs_date": when(
                date_text.rlike(_DATE_PATTERN), date_text.try_cast("date")
            ),
            "obs_value": when(
                value_text.rlike(_NUMBER_PATTERN), value_text.try_cast("double")
            ),
        }
    )
    is_finite = coalesce(F.abs("obs_value") < float("inf"), lit(False))
    parse_error = when(col("obs_date").isNull(), "malformed_date").when(
        ~is_finite & ~value_text.isin(*NULL_TOKENS), "malformed_value"
    )
    return parsed.withColumn("problem", parse_error)


def aggregate_lines(
    lines: DataFrame,
    catalog: DataFrame,
    extra_cols: Sequence[str] = (),
    closed: DataFrame | None = None,
) -> DataFrame:
    """Aggregate landed lines in a single pass, as input for `pulled_days` and `rejected_lines`.

    The result has one row per pull and date, holding the mean of its values, and one row per
    distinct `rejected` line. All lines that belong to the `closed` runs are rejected as late.
    """
    from_files = "file" in lines.columns
    if not from_files:
        lines = lines.withColumns(
            dict.fromkeys(_SOURCE_COLUMNS, lit(None).cast("string"))
        )
    parsed = parse_lines(lines).join(catalog, "series_id", "left")
    is_late = lit(False)
    if closed is not None:
        parsed = parsed.join(closed.withColumn("closed", lit(True)), RUN_KEY, "left")
        is_late = col("closed")
    reason = (
        when(isnotnull("broken_record") | isnull("pulled_at"), BROKEN_RECORD)
        .when(isnull("market_id"), "unknown_series")
        .when(is_late, LATE)
        .otherwise(col("problem"))
    )
    rejected_struct = struct("date_text", "value_text", "reason", *_SOURCE_COLUMNS)
    return (
        parsed.withColumn("reason", reason)
        .groupBy(
            *PULL_KEY,
            *exclude_names(catalog.columns, PULL_KEY),
            when(isnull("reason"), col("obs_date")).alias("obs_date"),
            when(isnotnull("reason"), rejected_struct).alias("rejected"),
        )
        .agg(
            avg("obs_value").alias("obs_value"),
            count("reason").alias("n_malformed"),
            *([collect_set("file").alias("files")] if from_files else []),
            *(F.min(name).alias(name) for name in extra_cols),
        )
    )


def rejected_lines(aggregated: DataFrame) -> DataFrame:
    """Return one row per rejected line, with its `reason` and source."""
    repeat_index = explode(sequence(lit(1), "n_malformed"))
    return (
        aggregated.filter(isnotnull("rejected"))
        .select(*PULL_KEY, "rejected.*", repeat_index)
        .drop("col")
    )


def pulled_days(aggregated: DataFrame, rules: PullRules = PullRules()) -> DataFrame:
    """Return the rows of catalogued pulls, as input for `observations` and `validate_pulls`.

    Rejected lines are counted on rows with a null date. `wanted` flags the dates within range.
    """
    obs_date = col("obs_date")
    in_range = obs_date.between(
        datetime_literal(rules.first_date), coalesce("end_date", obs_date)
    )
    return aggregated.dropna(subset=RUN_KEY).withColumn(
        "wanted", coalesce(in_range, lit(False))
    )


def find_delivery_faults(aggregated: DataFrame) -> DataFrame:
    """Return an error type (`fault`) and message (`complaint`) for each possibly incomplete run.

    A run is flagged, regardless of its values, if it has late-arriving lines or lines from a file
    that contains a corrupt record.
    """
    reason = col("rejected.reason")
    run_rows = aggregated.dropna(subset=RUN_KEY)
    late_message = lit(
        "Lines arrived after the run was logged, and weren't loaded"
    ).alias("complaint")
    late_faults = run_rows.filter(reason == LATE).select(
        *RUN_KEY, lit(LATE).alias("fault"), late_message
    )
    if "files" not in aggregated.columns:
        return late_faults
    corrupt_files = aggregated.filter(reason == BROKEN_RECORD).select("rejected.file")
    run_files = run_rows.select(*RUN_KEY, explode("files").alias("file")).distinct()
    corrupt_message = concat(lit("A record is broken in "), "file")
    affected_runs = run_files.join(corrupt_files, "file", "left_semi")
    return late_faults.union(
        affected_runs.select(*RUN_KEY, lit(UNREADABLE_FILE), corrupt_message)
    )


def observations(daily_rows: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the typed, in-range observations from `pulled_days`, including missing values."""
    return daily_rows.filter("wanted").select(
        "market_id", "series_name", *PULL_KEY, "obs_date", "obs_value", *extra_cols
    )


def validate_pulls(daily_rows: DataFrame, rules: PullRules = PullRules()) -> DataFrame:
    """Validate each pull in `pulled_days` as a whole, including dates that are already stored."""
    in_range = col("wanted")
    value = col("obs_value")
    has_invalid_negatives = col("series_name").isin(*rules.never_negative) & (
        col("n_negative") > 0
    )
    validation_result = (
        when(col("n_malformed") > 0, "malformed")
        .when(
            try_divide("n_missing", "n_rows") > rules.max_missing_share,
            "too_many_missing",
        )
        .when(has_invalid_negatives, "negative_spread")
        .otherwise(PASSED)
    )
    return (
        daily_rows.groupBy("market_id", "pulled_at", "series_name")
        .agg(
            F.sum("n_malformed").alias("n_malformed"),
            count_if(in_range).alias("n_rows"),
            count_if(in_range & value.isNull()).alias("n_missing"),
            count_if(in_range & (value < 0)).alias("n_negative"),
        )
        .withColumn("verdict", validation_result)
    )
