"""Data quality checks on the stored tables. Unless noted, an empty result means a check passed."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tidemark.plans.build import build_and_check
from tidemark.quality import comparisons, group_checks, order_checks, row_checks
from tidemark.quality.report import WARN, Check, SeverityConfig
from tidemark.queries._inputs import mart_rows
from tidemark.queries.features import (
    CROSS_ASSET_FEATURES_SQL,
    REGIME_FEATURE_MART_SQL,
    SPREAD_FEATURES_SQL,
    STAGED_SERIES_SQL,
)
from tidemark.queries.ingestion import SERIES_BACKFILL_SQL
from tidemark.regimes.predictions import PROBABILITIES
from tidemark.series import features, history, staging
from tidemark.series.features import MARKET_KEY
from tidemark.series.history import SERIES_KEY, SPREADS
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse, read_table

_log = logging.getLogger(__name__)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_history")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_history")


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all feature layers and return the result of each declared check for every market."""
    return build_and_check(Warehouse.working_copy(spark, data_dir)).check_results


# Mirrors the report's checks for the reference SQL: relation, check, status on failure, columns.
_DECLARED_CHECKS = """\
series_history        not_null      error  obs_date series_name series_id ingested_at
staged_hy_oas         not_null      error  obs_date obs_value
staged_hy_oas         unique        error  obs_date
staged_hy_oas         non_negative  error  obs_value
staged_ig_oas         not_null      error  obs_date obs_value
staged_ig_oas         unique        error  obs_date
staged_ig_oas         non_negative  error  obs_value
staged_vix            not_null      error  obs_date obs_value
staged_vix            unique        error  obs_date
staged_yield_curve    not_null      error  obs_date obs_value
staged_yield_curve    unique        error  obs_date
staged_ted_spread     not_null      error  obs_date
staged_ted_spread     unique        error  obs_date
spread_features       not_null      error  obs_date hy_oas
spread_features       not_null      warn   ig_oas
spread_features       unique        error  obs_date
cross_asset_features  not_null      error  obs_date
cross_asset_features  unique        error  obs_date
regime_feature_mart   not_null      error  obs_date hy_oas ig_oas vix yield_curve stress_composite
regime_feature_mart   not_null      error  hy_oas_zscore_252d hy_oas_mom_21d hy_oas_vol_21d
regime_feature_mart   unique        error  obs_date"""


def _graded_check_sql(relation: str, check: str, status: str, *columns: str) -> str:
    failure_clause = {
        "not_null": "where {0} is null",
        "non_negative": "where {0} < 0",
        "unique": "group by market_id, {0} having count({0}) > 1",
    }[check]
    query_template = f"""
    select m.market_id, '{relation}' as relation_name, '{{0}}' as column_name,
        '{check}' as check_name, count(o.market_id) as failures,
        if(count(o.market_id) = 0, 'pass', '{status}') as status
    from checked_markets as m
    left join (select market_id from {relation} {failure_clause}) as o using (market_id)
    group by m.market_id"""
    return " union all ".join(map(query_template.format, columns))


def _staged_layer_cte(name: str) -> str:
    return f"staged_{name} as (select * from all_staged where series_name = '{name}')"


DQ_REPORT_SQL = f"""
with checked_markets as (select distinct market_id from series_history),
all_staged as materialized ({STAGED_SERIES_SQL}),
{", ".join(map(_staged_layer_cte, staging.SERIES_NAMES))},
spread_features as materialized ({SPREAD_FEATURES_SQL}),
cross_asset_features as materialized ({CROSS_ASSET_FEATURES_SQL}),
regime_feature_mart as materialized ({REGIME_FEATURE_MART_SQL})
{" union all ".join(_graded_check_sql(*line.split()) for line in _DECLARED_CHECKS.splitlines())}"""


def dq_graded_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every market's null high-yield values, with statuses at error and warn severity."""
    is_hy_oas = col("series_name") == "hy_oas"
    severity_config = SeverityConfig(warn_if="> 20", error_if="> 50")
    check = Check(
        "series_history", "obs_value", "not_null", severity_config, where=is_hy_oas
    )
    return (
        _read_history(spark, data_dir)
        .groupBy(MARKET_KEY)
        .agg(
            count_if(is_hy_oas).alias("n_checked"),
            count_if(check.counted_rows()).alias("failures"),
        )
        .withColumn("status", severity_config.status())
        .withColumn(
            "status_warn_only", replace(severity_config, severity=WARN).status()
        )
    )


DQ_GRADED_THRESHOLDS_SQL = """
select market_id, count(*) filter (series_name = 'hy_oas') as n_checked,
    count(*) filter (series_name = 'hy_oas' and obs_value is null) as failures,
    case when failures > 50 then 'error' when failures > 20 then 'warn' else 'pass' end as status,
    if(failures > 20, 'warn', 'pass') as status_warn_only
from series_history group by market_id"""


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with `hy_oas` but a null `ig_oas`, which fail the build's only warning check."""
    spreads_df = features.spread_features(
        staging.align_series(_read_history(spark, data_dir), SPREADS)
    )
    return spreads_df.filter(row_checks.is_null("ig_oas")).select(
        *MARKET_KEY, "obs_date", "hy_oas"
    )


DQ_NOT_NULL_SQL = f"""
select market_id, obs_date, hy_oas from ({SPREAD_FEATURES_SQL}) where ig_oas is null"""


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative credit spreads that remain after staging and would fail a build."""
    spreads_df = staging.staged_series(_read_history(spark, data_dir), SPREADS)
    return spreads_df.filter(row_checks.is_negative("obs_value"))


DQ_NON_NEGATIVE_SQL = f"""
select * from ({STAGED_SERIES_SQL}) where series_name in ('hy_oas', 'ig_oas') and obs_value < 0"""


def dq_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which the high-yield spread is below the investment-grade spread."""
    spreads_df = features.spread_features(
        staging.align_series(_read_history(spark, data_dir), SPREADS)
    )
    invalid_df = spreads_df.filter(row_checks.violates_rule("hy_oas >= ig_oas"))
    return invalid_df.select(*MARKET_KEY, "obs_date", *SPREADS)


DQ_EXPRESSION_IS_TRUE_SQL = f"""
select market_id, obs_date, hy_oas, ig_oas from ({SPREAD_FEATURES_SQL}) where hy_oas < ig_oas"""


def dq_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored probabilities outside [0, 1] and stress levels of 3 or more."""
    range_checks = {
        name: row_checks.is_out_of_range(name, 0, 1) for name in PROBABILITIES
    }
    range_checks["stress_composite"] = row_checks.is_out_of_range(
        "stress_composite", high=3, inclusive=False
    )
    id_columns = ["market_id", "obs_date", "scored_at"]
    return row_checks.find_invalid_values(
        _read_predictions(spark, data_dir), id_columns, range_checks
    )


DQ_ACCEPTED_RANGE_SQL = """
select market_id, obs_date, scored_at, column_name, bad_value
from prediction_history unpivot (
    bad_value for column_name in (prob_compression, prob_elevated, prob_stress, stress_composite)
) where if(column_name = 'stress_composite', bad_value >= 3, bad_value not between 0 and 1)"""


def dq_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion log rows whose error message is empty or contains only spaces."""
    log_df = read_table(spark, data_dir, "ingestion_log")
    is_empty_untrimmed = row_checks.is_empty("error_message", trim=False).alias(
        "empty_untrimmed"
    )
    blank_df = log_df.filter(row_checks.is_empty("error_message"))
    return blank_df.select("market_id", "run_id", "run_at", is_empty_untrimmed)


DQ_NOT_EMPTY_STRING_SQL = """
select market_id, run_id, run_at, error_message = '' as empty_untrimmed
from ingestion_log where regexp_full_match(error_message, ' *')"""


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored regime labels other than the three that have a probability column."""
    accepted_labels = ["compression", "elevated", "stress"]
    return group_checks.accepted_values(
        _read_predictions(spark, data_dir), "regime_label", accepted_labels
    )


DQ_ACCEPTED_VALUES_SQL = """
select regime_label, count(*) as n_rows from prediction_history
where regime_label not in ('compression', 'elevated', 'stress') group by all"""


def dq_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disallowed placeholder values found in the provider's landed data."""
    lines_df = read_table(spark, data_dir, "landed_observations")
    placeholders = ["N/A", "null", "#VALUE!", "Infinity", "-999"]
    return group_checks.not_accepted_values(lines_df, "value_text", placeholders)


DQ_NOT_ACCEPTED_VALUES_SQL = """
select distinct value_text from landed_observations
where value_text in ('N/A', 'null', '#VALUE!', 'Infinity', '-999')"""


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate run IDs in the ingestion log."""
    return group_checks.unique(read_table(spark, data_dir, "ingestion_log"), "run_id")


DQ_UNIQUE_SQL = """
select run_id, count(*) as n_rows from ingestion_log group by all having n_rows > 1"""


def dq_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (market, series, date) keys in the series history."""
    return group_checks.unique_combination(
        _read_history(spark, data_dir), [*SERIES_KEY, "obs_date"]
    )


DQ_UNIQUE_COMBINATION_SQL = """
select market_id, series_name, obs_date, count(*) as n_rows
from series_history group by all having n_rows > 1"""


def dq_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored series whose values are all null."""
    return group_checks.at_least_one(
        _read_history(spark, data_dir), "obs_value", SERIES_KEY
    )


DQ_AT_LEAST_ONE_SQL = """
select market_id, series_name, count(*) as n_rows
from series_history group by all having bool_and(obs_value is null)"""


def dq_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series with a constant value, which suggests a stuck feed."""
    return group_checks.not_constant(
        _read_history(spark, data_dir), "obs_value", SERIES_KEY
    )


DQ_NOT_CONSTANT_SQL = """
select market_id, series_name, any_value(obs_value) as constant_value
from series_history group by all having count(distinct obs_value) = 1"""


def dq_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored series in which fewer than 95% of values are non-null."""
    history_df = _read_history(spark, data_dir)
    return group_checks.not_null_proportion(
        history_df, "obs_value", at_least=0.95, groups=SERIES_KEY
    )


DQ_NOT_NULL_PROPORTION_SQL = """
select market_id, series_name, count(*) as n_rows,
    count(obs_value) / count(*) as not_null_proportion
from series_history group by all having 20 * count(obs_value) < 19 * count(*)"""


def dq_recency(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2024, 6, 27)
) -> DataFrame:
    """Return stale series, whose latest date is more than 14 days before `as_of`."""
    history_df = _read_history(spark, data_dir)
    stale_df = group_checks.recency(
        history_df, "obs_date", "day", 14, as_of, groups=SERIES_KEY
    )
    return stale_df.withColumnRenamed("threshold", "threshold_date")


DQ_RECENCY_SQL = """
select market_id, series_name, max(obs_date) as most_recent, date '2024-06-13' as threshold_date
from series_history group by market_id, series_name having most_recent < threshold_date"""


def dq_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date gaps and duplicates per series. With no trading calendar, weekends are gaps."""
    return order_checks.sequential_values(
        _read_history(spark, data_dir),
        "obs_date",
        1,
        "day",
        SERIES_KEY,
        previous_column="previous_date",
    )


DQ_SEQUENTIAL_VALUES_SQL = """
select market_id, series_name, obs_date,
    lag(obs_date) over (partition by market_id, series_name order by obs_date) as previous_date
from series_history qualify obs_date - previous_date <> 1"""


def dq_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads whose date range is invalid or overlaps that of the market's next load."""
    loads_df = read_table(spark, data_dir, "ingestion_log").filter(
        col("rows_inserted") > 0
    )
    return order_checks.exclusive_ranges(
        loads_df,
        "min_date",
        "max_date",
        MARKET_KEY,
        gaps="required",
        allow_zero_length=True,
        next_column="next_min_date",
    )


DQ_EXCLUSIVE_RANGES_SQL = """
select market_id, min_date, max_date,
    lead(min_date) over (
        partition by market_id order by min_date nulls last, max_date nulls last
    ) as next_min_date
from ingestion_log where rows_inserted > 0
qualify min_date is null or max_date is null or min_date > max_date or next_min_date <= max_date"""


def dq_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations after June 2023 whose series is unknown or discontinued."""
    orphans_df = comparisons.relationships_where(
        _read_history(spark, data_dir),
        "series_id",
        read_table(spark, data_dir, "series_catalog"),
        "series_id",
        child_condition="obs_date > date '2023-06-30'",
        parent_condition="end_date is null",
    )
    return orphans_df.select("market_id", "series_id", "obs_date", "ingested_at")


DQ_RELATIONSHIPS_WHERE_SQL = """
select market_id, series_id, obs_date, ingested_at from series_history
where obs_date > date '2023-06-30'
    and series_id not in (select series_id from series_catalog where end_date is null)"""


def dq_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets whose series count differs between the history and the catalog."""
    catalog_df = read_table(spark, data_dir, "series_catalog")
    stored_series_df = _read_history(spark, data_dir).select(SERIES_KEY).distinct()
    mismatches_df = comparisons.cardinality_equality(
        catalog_df,
        "market_id",
        stored_series_df,
        "market_id",
        sides=("catalog", "history"),
    )
    return mismatches_df.withColumnRenamed("n_rows", "n_series")


DQ_CARDINALITY_EQUALITY_SQL = """
select * from (
    select market_id, 'catalog' as side, count(*) as n_series from series_catalog group by 1
    union all
    select market_id, 'history', count(distinct series_name) from series_history group by 1
) qualify count(*) over (partition by market_id, n_series) = 1"""


def dq_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the staged series before and after a backfill, to two decimals. Nothing is written.

    Series unaffected by the backfill are identical on both sides, so they are not staged.
    """
    archive_df = read_table(spark, data_dir, "archive_pulls")
    pulls_df = history.select_backfill_pulls(
        archive_df, read_table(spark, data_dir, "series_catalog")
    )
    before_df = staging.staged_series(_read_history(spark, data_dir), SPREADS).join(
        pulls_df, SERIES_KEY, "semi"
    )
    after_df = staging.staged_series(history.build_backfill_rows(pulls_df), SPREADS)
    return comparisons.equality(before_df, after_df, precision=2)


ROUNDED_STAGED_SERIES_SQL = f"""
select * replace (round(obs_value::varchar::decimal(37, 6), 2)::double as obs_value)
from ({STAGED_SERIES_SQL})"""

DQ_EQUALITY_SQL = f"""
with backfilled as ({SERIES_BACKFILL_SQL}), a as ({ROUNDED_STAGED_SERIES_SQL}),
b as (with series_history as (select * from backfilled) {ROUNDED_STAGED_SERIES_SQL})
select 'a_minus_b' as which_diff, * from (from a except from b)
union all
select 'b_minus_a', * from (from b except from a)"""


def _log_failure_count(counts_df: DataFrame, column: str) -> DataFrame:
    """Log the total failure count of a row count check and return its materialized rows."""
    counts_df = materialize(counts_df, "row-counts")
    failure_count = comparisons.get_failure_count(counts_df, column)
    _log.log(
        logging.WARNING if failure_count else logging.INFO,
        "%d failures by %s",
        failure_count,
        column,
    )
    return counts_df


ROW_COUNTS_SQL = f"""
select * from (select market_id, count(*) as count_a from prediction_history group by all)
full join (
    select market_id, count(*) as count_b from ({REGIME_FEATURE_MART_SQL}) group by all
) using (market_id)"""


def dq_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every market whether its prediction and mart row counts are equal."""
    predictions_df = _read_predictions(spark, data_dir)
    mart_df = mart_rows(spark, data_dir)
    return _log_failure_count(
        comparisons.equal_rowcount(predictions_df, mart_df, MARKET_KEY), "diff_count"
    )


DQ_EQUAL_ROWCOUNT_SQL = f"""
select *, abs(count_a - count_b) as diff_count, (count_a <> count_b) is true as failed
from ({ROW_COUNTS_SQL})"""


def dq_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every market whether it has fewer predictions than mart rows, as expected."""
    predictions_df = _read_predictions(spark, data_dir)
    mart_df = mart_rows(spark, data_dir)
    counts_df = comparisons.fewer_rows_than(predictions_df, mart_df, MARKET_KEY)
    return _log_failure_count(counts_df, "row_count_delta")


DQ_FEWER_ROWS_THAN_SQL = f"""
select *, case when count_a > count_b then count_a - count_b
    when count_a = count_b then 1 else 0 end as row_count_delta
from ({ROW_COUNTS_SQL})"""
