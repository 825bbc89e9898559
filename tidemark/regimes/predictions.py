"""Queries over stored predictions: unscored dates, current regimes and regime shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    desc,
    format_string,
    get,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
)

from tidemark.functions.arithmetic import round_half_away, zero_if_null
from tidemark.functions.text import slugify
from tidemark.operators.ranking import deduplicate
from tidemark.operators.reshape import build_pivot_columns

# The regimes that have a probability column in a prediction.
REPORTED_REGIMES = ("compression", "elevated", "stress")
PROBABILITIES = tuple(f"prob_{name}" for name in REPORTED_REGIMES)

# Alert message template. Arguments: previous label, new label, date and confidence.
SHIFT_MESSAGE = "Credit regime shift: %s -> %s as of %s (confidence %.2f)"


def confidence() -> Column:
    """Return the highest reported probability, which may not be that of the row's own label."""
    return greatest(*map(zero_if_null, PROBABILITIES)).alias("confidence")


def get_latest_per_day(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each market and date."""
    return deduplicate(predictions, ["market_id", "obs_date"], [desc("scored_at")])


def get_latest_per_market(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each market's most recent date."""
    return deduplicate(
        predictions, ["market_id"], [desc("obs_date"), desc("scored_at")]
    )


def get_last_two_days(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each of a market's two most recent dates.

    Older dates are filtered out before the only shuffle.
    """
    by_market = Window.partitionBy("market_id")
    date_rank = dense_rank().over(by_market.orderBy(desc("obs_date")))
    recent = predictions.withColumn("_age", date_rank).filter("_age <= 2")
    return get_latest_per_day(recent.drop("_age"))


def scored_through(predictions: DataFrame) -> DataFrame:
    """Return each market's latest scored date."""
    return predictions.groupBy("market_id").agg(
        F.max("obs_date").alias("scored_through")
    )


def is_unscored(date_col: Column) -> Column:
    """Check whether a date is after the row's `scored_through`. Earlier gaps are not backfilled."""
    return col("scored_through").isNull() | (date_col > col("scored_through"))


def current_regime(predictions: DataFrame) -> DataFrame:
    """Return each market's latest regime, with probabilities and spread rounded to three decimals."""
    rounded_cols = [
        round_half_away(name, 3).alias(name) for name in (*PROBABILITIES, "hy_oas")
    ]
    return get_latest_per_market(predictions).select(
        "market_id", "obs_date", "regime_label", *rounded_cols
    )


def summarize_regimes(predictions: DataFrame) -> DataFrame:
    """Return the day count, share of days, mean spread and mean stress per market and regime."""
    total_days = F.sum("n_days").over(Window.partitionBy("market_id"))
    return (
        get_latest_per_day(predictions)
        .groupBy("market_id", "regime_label")
        .agg(
            count("*").alias("n_days"),
            avg("hy_oas").alias("avg_hy_oas"),
            avg("stress_composite").alias("avg_stress_composite"),
        )
        .select(
            "market_id",
            "regime_label",
            "n_days",
            (col("n_days") / total_days).alias("day_share"),
            "avg_hy_oas",
            "avg_stress_composite",
        )
    )


def count_regime_by_group(
    predictions: DataFrame,
    markets: DataFrame,
    group_col: str = "sector",
    regime: str = "stress",
) -> DataFrame:
    """Count the markets in `regime` on each scored date, pivoted by `group_col`.

    Pivot values come from `markets`, and each column is named with the slug of `<group_col>_<value>`,
    so values that differ only in case or symbols share a column. Markets with a null value are not
    counted. Raises `ValueError` if there are more pivot columns than `spark.sql.pivotMaxValues`.
    """
    slug = slugify(concat(lit(f"{group_col}_"), group_col)).alias("name")
    market_groups = (
        markets.dropna(subset=group_col).select("market_id", slug).distinct()
    )
    max_values = int(markets.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = sorted(
        name
        for (name,) in market_groups.select("name")
        .distinct()
        .limit(max_values + 1)
        .collect()
    )
    if len(pivot_values) > max_values:
        raise ValueError(
            f"{group_col} has more than {max_values} values, too many to be columns"
        )
    daily_labels = get_latest_per_day(select_regime_labels(predictions)).join(
        market_groups, "market_id", "left"
    )
    market_count = count_if(col("regime_label") == regime).alias("markets")
    counts = daily_labels.groupBy("obs_date", "name").agg(market_count)
    pivot_cols = build_pivot_columns("name", pivot_values, then_value=col("markets"))
    return (
        counts.groupBy("obs_date").agg(*pivot_cols)
        if pivot_cols
        else counts.select("obs_date").distinct()
    )


def select_regime_labels(predictions: DataFrame) -> DataFrame:
    """Select the prediction columns needed to detect regime shifts."""
    return predictions.select(
        "market_id", "obs_date", "scored_at", "regime_label", confidence()
    )


def standings(daily_labels: DataFrame) -> DataFrame:
    """Return each market's latest regime and whether it differs from the previous scored date's.

    Expects the output of `select_regime_labels`. `newest_days` holds those two dates' rows, which is
    all the state needed to process further predictions incrementally.
    """
    day_struct = struct("obs_date", "scored_at", "regime_label", "confidence")
    current, previous = (get("newest_days", index) for index in range(2))
    return (
        get_last_two_days(daily_labels)
        .groupBy("market_id")
        .agg(sort_array(collect_list(day_struct), asc=False).alias("newest_days"))
        .select(
            "market_id",
            *(
                current[name].alias(name)
                for name in ("obs_date", "regime_label", "confidence")
            ),
            previous["regime_label"].alias("previous_label"),
            "newest_days",
        )
        .withColumn("is_shift", is_shift())
    )


def is_shift() -> Column:
    """Check whether a row has a `previous_label` that differs from its `regime_label`."""
    return coalesce(col("previous_label") != col("regime_label"), lit(False))


def build_shift_alerts(predictions: DataFrame) -> DataFrame:
    """Build an alert for each market whose regime changed between its two latest scored dates."""
    message_args = [
        "previous_label",
        "regime_label",
        col("obs_date").cast("string"),
        "confidence",
    ]
    return (
        standings(select_regime_labels(predictions))
        .filter("is_shift")
        .select(
            "market_id",
            "obs_date",
            "previous_label",
            "regime_label",
            "confidence",
            format_string(SHIFT_MESSAGE, *message_args).alias("message"),
        )
    )


def build_shift_history(predictions: DataFrame) -> DataFrame:
    """Return every regime shift, with the start date and length of the preceding regime's run."""
    by_date = Window.partitionBy("market_id").orderBy("obs_date")
    run_starts = (
        get_latest_per_day(select_regime_labels(predictions))
        .withColumns(
            {
                "previous_label": lag("regime_label").over(by_date),
                "day_no": row_number().over(by_date).cast("bigint"),
            }
        )
        .filter(~col("regime_label").eqNullSafe(col("previous_label")))
    )
    return run_starts.select(
        "market_id",
        "obs_date",
        "previous_label",
        "regime_label",
        "confidence",
        lag("obs_date").over(by_date).alias("previous_since"),
        (col("day_no") - lag("day_no").over(by_date)).alias("previous_days"),
    ).filter(col("previous_label").isNotNull())
