"""Warehouse table definitions: schemas, partitioning, and the keys used to replace rows."""

from __future__ import annotations

from typing import NamedTuple

# The series that the features are built from.
SERIES_NAMES = ("hy_oas", "ig_oas", "vix", "yield_curve", "ted_spread")

# Fallback partition for rows that have no dedicated one.
DEFAULT_PARTITION = "other"

# Enough for a few thousand markets. A warehouse can be created with more buckets.
DEFAULT_BUCKETS = 8


class Partition(NamedTuple):
    """Partitioning rule: `value` is a SQL expression over `column` naming a row's partition directory."""

    column: str
    value: str
    is_named_by_value: bool = False


class TableSpec(NamedTuple):
    """A table's schema and layout: partitioned by `partition`, then hash-bucketed by `bucket_key`.

    The `unstored` columns are not written to the data files and are read as 0.
    """

    columns: str
    replace_key: tuple[str, ...] = ()
    partition: Partition | None = None
    bucket_key: str | None = None
    buckets: int = DEFAULT_BUCKETS
    unstored: tuple[str, ...] = ()


def _partition_by_day(column: str) -> Partition:
    return Partition(column, f"coalesce(string(date({column})), '{DEFAULT_PARTITION}')")


def _market_keyed_spec(columns: str) -> TableSpec:
    return TableSpec(columns, ("market_id",), bucket_key="market_id")


# Other series names are unbounded in cardinality and length, so they share the default partition.
_BY_SERIES = Partition(
    "series_name",
    f"if(series_name in {SERIES_NAMES}, series_name, '{DEFAULT_PARTITION}')",
    True,
)
_BY_YEAR = Partition(
    "obs_date", f"coalesce(string(year(obs_date)), '{DEFAULT_PARTITION}')"
)
_BY_MONTH = Partition("obs_date", "concat(year(obs_date), '-', month(obs_date))")

_REVISION_TYPE = "struct<ingested_at: timestamp_ntz, obs_value: double>"

# Parameters of a Gaussian hidden Markov model over scaled features, including its feature scaler.
MODEL_PARAMS_TYPE = """struct<
    start_prob: array<double>, trans: array<array<double>>,
    means: array<array<double>>, covars: array<array<array<double>>>,
    scaler_mean: array<double>, scaler_scale: array<double>>"""

_PREDICTION_SCHEMA = """
    market_id bigint not null, obs_date date not null,
    regime_label string not null, regime_state int not null,
    prob_compression double, prob_elevated double, prob_stress double,
    hy_oas double, stress_composite double, scored_at timestamp_ntz not null"""

_INPUT_TABLES = {
    "markets": TableSpec(
        """market_id bigint not null, market_name string, sector string, desk_note string,
        venue_lat double, venue_lon double, feed_lat double, feed_lon double"""
    ),
    "series_catalog": TableSpec(
        """series_id string not null, market_id bigint not null, series_name string not null,
        end_date date"""
    ),
    "landed_observations": TableSpec(
        """series_id string not null, pulled_at timestamp_ntz not null,
        date_text string not null, value_text string"""
    ),
    "archive_pulls": TableSpec(
        """series_id string not null, pulled_at timestamp_ntz not null,
        observations array<struct<obs_date: date, obs_value: double>>"""
    ),
    "intraday_quotes": TableSpec(
        """series_id string not null, quoted_at timestamp_ntz not null, quote_value double,
        received_at timestamp_ntz not null"""
    ),
    "candidate_fits": TableSpec(
        f"""market_id bigint not null, n_components int not null, restart_no int not null,
        params {MODEL_PARAMS_TYPE}"""
    ),
    "pages": TableSpec("page_id bigint not null, url string, html string"),
}

_RESULT_TABLES = {
    "series_history": TableSpec(
        """market_id bigint not null, obs_date date not null, series_name string not null,
        series_id string not null, obs_value double, ingested_at timestamp_ntz not null""",
        ("market_id", "series_name"),
        _BY_SERIES,
        "market_id",
    ),
    "series_coverage": TableSpec(
        """market_id bigint not null, series_name string not null,
        first_date date not null, last_date date not null, n_rows bigint not null""",
        ("market_id", "series_name"),
        bucket_key="market_id",
    ),
    "backfills": TableSpec(
        "market_id bigint not null, series_name string not null, pulled_at timestamp_ntz"
    ),
    "ingestion_log": TableSpec(
        """market_id bigint not null, run_id string not null, run_at timestamp_ntz not null,
        series_pulled int not null, rows_inserted int not null, min_date date, max_date date,
        status string not null, error_message string""",
        partition=_partition_by_day("run_at"),
    ),
    "pulled_observations": TableSpec(
        """market_id bigint not null, series_name string not null, series_id string not null,
        pulled_at timestamp_ntz not null, obs_date date not null, obs_value double,
        file_format string not null"""
    ),
    "regime_feature_mart": TableSpec(
        """market_id bigint not null, obs_date date,
        hy_oas double, ig_oas double, vix double, yield_curve double, hy_ig_spread_ratio double,
        hy_oas_zscore_252d double, ig_oas_zscore_252d double, vix_zscore_252d double,
        hy_oas_mom_21d double, hy_oas_mom_63d double, vix_mom_21d double,
        yield_curve_mom_21d double, hy_oas_vol_21d double, hy_oas_vol_63d double,
        stress_composite double""",
        ("market_id", "obs_date"),
        _BY_YEAR,
        "market_id",
    ),
    "feature_scalers": TableSpec("""market_id bigint not null,
        scaler_mean array<double> not null, scaler_scale array<double> not null"""),
    "model_artifacts": TableSpec(
        f"""market_id bigint not null, model_name string not null, model_version bigint not null,
        created_at timestamp_ntz not null, params {MODEL_PARAMS_TYPE} not null,
        metadata string not null""",
        bucket_key="market_id",
    ),
    "prediction_history": _market_keyed_spec(_PREDICTION_SCHEMA),
}

_REPORT_TABLES = {
    "rejected_lines": TableSpec(
        """series_id string not null, pulled_at timestamp_ntz, date_text string, value_text string,
        reason string not null, file string, broken_record string""",
        partition=_partition_by_day("pulled_at"),
    ),
    "late_days": TableSpec("market_id bigint not null, obs_date date"),
    "retrainings": TableSpec(
        "finished_at timestamp_ntz not null, n_models bigint not null"
    ),
    "check_results": TableSpec(
        """market_id bigint not null, relation_name string not null, column_name string not null,
        check_name string not null, failures bigint not null, status string not null"""
    ),
    "skipped_markets": TableSpec(
        "market_id bigint not null, reason string not null, run_at timestamp_ntz not null"
    ),
    "current_regime": _market_keyed_spec(
        """market_id bigint not null, obs_date date not null, regime_label string not null,
        prob_compression double, prob_elevated double, prob_stress double, hy_oas double"""
    ),
    "regime_alerts": _market_keyed_spec(
        """market_id bigint not null, obs_date date not null, previous_label string not null,
        regime_label string not null, confidence double not null, message string not null"""
    ),
}

_STREAMING_TABLES = {
    "staged_series": TableSpec(
        """market_id bigint not null, series_name string not null, obs_date date not null,
        obs_value double not null""",
        ("market_id", "series_name", "obs_date"),
        _BY_YEAR,
        "market_id",
    ),
    "streamed_revisions": TableSpec(
        """market_id bigint not null, series_name string not null, obs_date date not null,
        obs_value double, ingested_at timestamp_ntz not null, supersedes boolean not null""",
        partition=_BY_YEAR,
        bucket_key="market_id",
    ),
    "streamed_levels": TableSpec(
        f"""market_id bigint not null, obs_date date not null,
        hy_oas {_REVISION_TYPE}, ig_oas {_REVISION_TYPE}, vix {_REVISION_TYPE}, yield_curve {_REVISION_TYPE}""",
        partition=_BY_YEAR,
        bucket_key="market_id",
    ),
    "streamed_spines": TableSpec(
        "market_id bigint not null, obs_date date not null, n_rows bigint not null",
        ("market_id", "obs_date"),
        bucket_key="market_id",
    ),
    "streamed_quotes": TableSpec(
        f"{_INPUT_TABLES['intraday_quotes'].columns}, obs_date date not null",
        partition=_BY_MONTH,
        bucket_key="series_id",
    ),
    "daily_quotes": TableSpec(
        """series_id string not null, obs_date date not null, obs_value double,
        n_quotes bigint not null, n_values bigint not null""",
        ("series_id", "obs_date"),
        _BY_MONTH,
        "series_id",
    ),
    "streamed_predictions": TableSpec(
        f"{_PREDICTION_SCHEMA}, previous_label string, is_shift boolean not null"
    ),
    "serving_models": _market_keyed_spec(
        "market_id bigint not null, model_version bigint not null, rebuilt_on date not null"
    ),
    "regime_standings": _market_keyed_spec(
        """market_id bigint not null, obs_date date not null, regime_label string not null,
        confidence double not null, previous_label string, is_shift boolean not null,
        newest_days array<struct<
            obs_date: date, scored_at: timestamp_ntz, regime_label: string, confidence: double
        >> not null"""
    ),
}

TABLES = {**_INPUT_TABLES, **_RESULT_TABLES, **_REPORT_TABLES, **_STREAMING_TABLES}
