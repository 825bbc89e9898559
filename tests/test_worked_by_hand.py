"""Query tests on simple tables with hand-computed expected results."""

import math

import pytest

from tests.building import at, get_nullable_schema, day, write_table
from tests.comparing import assert_rows_equal
from tidemark.queries import ingestion, monitoring, quality, quotes
from tidemark.series.features import feature_mart, apply_to_single_market


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes rows to a table and runs a query against it."""

    def run_query(query, table: str, rows: list[tuple]):
        write_table(tmp_path, table, rows)
        return query(spark, str(tmp_path))

    return run_query


def load(series_name: str, number: int, value: float | None, hour: int = 0) -> tuple:
    return 1, day(number), series_name, "id", value, at(hour)


def make_linear_series(num_days: int) -> list[tuple]:
    """Generate rows where day n has spreads n and n / 2, VIX 1000 - 2n and yield curve -n."""
    coefficients = {
        "hy_oas": (0, 1),
        "ig_oas": (0, 0.5),
        "vix": (1000, -2),
        "yield_curve": (0, -1),
    }
    return [
        load(series_name, n, float(intercept + slope * n))
        for series_name, (intercept, slope) in coefficients.items()
        for n in range(1, num_days + 1)
    ]


def expected_last_zscore(n: int) -> float:
    """Return the z-score of the last of n linearly increasing values: (n - 1) / 2 steps above the mean."""
    return (n - 1) / 2 / math.sqrt(n * (n + 1) / 12)


def test_single_market_does_not_require_market_id(frame):
    history_df = frame(
        get_nullable_schema("series_history"), make_linear_series(253)
    ).drop("market_id")
    mart_df = apply_to_single_market(feature_mart, history_df)
    assert "market_id" not in mart_df.columns
    assert_rows_equal(
        mart_df["obs_date", "hy_oas_zscore_252d"],
        [(day(253), expected_last_zscore(252))],
    )


def test_coverage_counts_revisions_and_nulls(run):
    history_rows = [
        load("vix", 3, 1.0),
        load("vix", 3, 2.0, hour=1),
        load("vix", 9, None),
    ]
    coverage_df = run(ingestion.series_coverage, "series_history", history_rows)
    assert_rows_equal(coverage_df, [(1, "vix", day(3), day(9), 3)])


def test_daily_mean_uses_latest_version_of_each_quote(run):
    quote_versions = [
        (1, 1.0, 1),
        (1, 5.0, 99),
        (2, 2.0, 2),
        (2, 2.0, 2),
        (3, math.nan, 3),
    ]
    rows = [
        ("id", at(hour), v, at(received_hour))
        for hour, v, received_hour in [*quote_versions, (24, None, 24)]
    ]
    means_df = run(quotes.resample_daily, "intraday_quotes", rows)
    assert_rows_equal(
        means_df, [("id", day(183), 3.5, 3, 2), ("id", day(184), None, 1, 0)]
    )


def prediction(number: int, label: str, spread: float | None, hour: int = 0) -> tuple:
    return 1, day(number), label, 0, None, None, 0.25, spread, 1.0, at(hour)


def test_regime_distribution_deduplicates_rescored_days(run):
    rows = [
        prediction(1, "calm", 2.0),
        prediction(2, "calm", 4.0),
        prediction(3, "calm", None),
    ]
    rows += [prediction(4, "calm", 100.0), prediction(4, "wild", 8.0, hour=1)]
    distribution_df = run(monitoring.regime_distribution, "prediction_history", rows)
    assert_rows_equal(
        distribution_df,
        [(1, "calm", 3, 0.75, 3.0, 1.0), (1, "wild", 1, 0.25, 8.0, 1.0)],
    )


def test_recent_rows_and_blank_messages(run):
    messages = ["", "  ", "\t", "x", None, " x"]
    log_rows = [
        (1, "run", at(n), 5, 0, None, None, "failed", text)
        for n, text in enumerate(messages)
    ]
    blank_df = run(quality.dq_not_empty_string, "ingestion_log", log_rows)
    assert_rows_equal(blank_df, [(1, "run", at(0), True), (1, "run", at(1), False)])

    recent_df = run(
        ingestion.recent_rows, "prediction_history", [prediction(7, "calm", 1.0)]
    )
    expected_runs = [
        (1, "run", 6 - n, at(n), "failed", 0, None, None) for n in range(1, 6)
    ]
    assert_rows_equal(
        recent_df,
        [*expected_runs, (1, "prediction", 1, at(0), "calm", None, day(7), 0.25)],
    )


def test_placeholders_are_matched_exactly(run):
    rows = [
        ("id", at(0), "", text) for text in ("N/A", "N/A", "n/a", " -999", "-999", None)
    ]
    violations_df = run(quality.dq_not_accepted_values, "landed_observations", rows)
    assert_rows_equal(violations_df, [("N/A",), ("-999",)])
