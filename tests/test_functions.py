"""Unit tests for the column functions."""

import hashlib
import math
from datetime import datetime, timedelta, timezone

import pytest

from tests.comparing import assert_rows_equal
from tidemark.functions import arithmetic, dates, geo, text, urls


def _assert_expression_results(frame, schema, expression, cases):
    """Check an expression against cases given as input values followed by the expected result."""
    df = frame(schema, [case[:-1] for case in cases])
    assert_rows_equal(df.withColumn("result", expression), cases)


def test_safe_add_and_subtract_treat_nulls_as_zero(frame):
    df = frame("a int, b int, c int", [(5, 2, 1), (None, 2, None), (None, None, None)])
    result_df = df.select(arithmetic.safe_add(*"abc"), arithmetic.safe_subtract(*"abc"))
    assert_rows_equal(result_df.toDF("sum", "difference"), [(8, 2), (2, -2), (0, 0)])


def test_division_returns_null_for_invalid_operands(frame):
    df = frame("a int, b int", [(6, 4), (6, 0), (6, -2), (None, 2), (6, None)])
    result_df = df.select(
        "b", arithmetic.safe_divide(*"ab"), arithmetic.positive_ratio(*"ab")
    )
    expected = [
        (4, 1.5, 1.5),
        (0, None, None),
        (-2, -3.0, None),
        (2, None, None),
        (None,) * 3,
    ]
    assert_rows_equal(result_df.toDF("b", "quotient", "ratio"), expected)


def test_width_bucket_lower_bound_is_inclusive(frame):
    cases = [
        (-5.0, 0),
        (1.0, 1),
        (2.999, 1),
        (3.0, 2),
        (9.0, 5),
        (12.0, 5),
        (None, None),
    ]
    _assert_expression_results(
        frame, "x double", arithmetic.width_bucket("x", 1, 9, 4), cases
    )
    with pytest.raises(ValueError, match="low < high"):
        arithmetic.width_bucket("x", 9, 1, 4)


def test_rounding(frame):
    cases = [
        (0.0625, 0.063),
        (-0.0625, -0.063),
        (1e30, 1e30),
        (1e308, 1e308),
        (None, None),
    ]
    _assert_expression_results(
        frame, "x double", arithmetic.round_half_away("x", 3), cases
    )
    cases = [
        (1.005, 1.01),
        (-2.6749996, -2.68),
        (2.674999, 2.67),
        (1e300, 1e300),
        (None, None),
    ]
    _assert_expression_results(
        frame, "x double", arithmetic.round_as_decimal("x", 2), cases
    )


def test_precise_mean_is_exact_for_constant_values(frame):
    df = frame(
        "x double", [(value,) for value in (0.1, 4.3271, 1e-30) for _ in range(251)]
    )
    means_df = df.groupBy("x").agg(arithmetic.precise_mean("x"))
    assert all(value == mean for value, mean in means_df.collect())


@pytest.mark.parametrize(
    ("unit", "crossed"),
    {
        "year": 1,
        "quarter": 1,
        "month": 1,
        "week": 1,
        "day": 1,
        "hour": 2,
        "minute": 61,
    }.items(),
)
def test_count_period_boundaries_counts_crossings_not_elapsed_periods(
    frame, unit, crossed
):
    sunday = datetime(2023, 12, 31, 23, 59, 59)
    monday = datetime(2024, 1, 1, 1, 0, 0)
    cases = [(sunday, monday, crossed), (monday, sunday, -crossed), (monday, monday, 0)]
    boundary_count = dates.count_period_boundaries("a", "b", unit)
    _assert_expression_results(
        frame, "a timestamp_ntz, b timestamp_ntz", boundary_count, cases
    )


def test_ntz_timestamps_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(
        2024, 3, 10, 4, 30, 59, 999999, timezone(timedelta(hours=2))
    )
    formatted_df = spark.range(1).select(
        dates.format_compact_timestamp(dates.datetime_literal(dst_gap_time))
    )
    assert formatted_df.first()[0] == "20240310_023059"


def test_rejects_unknown_units(spark):
    with pytest.raises(ValueError, match="unit must be"):
        dates.add_periods("a", "fortnight", 1)
    with pytest.raises(ValueError, match="unit must be"):
        geo.haversine_distance(("a", "b"), ("c", "d"), "m")


def test_slugify(frame):
    cases = [
        ("High Yield - Europe", "high_yield_europe"),
        ("!9 lives", "_9_lives"),
        (" Énergie\tIİ__ ", "_nergieii___"),
        ("%", ""),
        (None, ""),
    ]
    _assert_expression_results(frame, "name string", text.slugify("name"), cases)
    _assert_expression_results(
        frame, "name string", text.slugify(text.slugify("name")), cases
    )


def test_surrogate_key_distinguishes_null_from_empty_string(frame):
    cases = [
        (1, note, hashlib.md5(hash_input.encode()).hexdigest())
        for note, hash_input in [("é", "1-é"), ("", "1-"), (None, "1-_null_")]
    ]
    _assert_expression_results(
        frame, "id int, note string", text.surrogate_key(["id", "note"]), cases
    )


def test_extracts_url_parts(frame):
    cases = [
        ("https://a.test:80/x/y/?id=1&uid=2#top", "a.test:80", "x/y/", "1"),
        ("android-app://b.test/z?uid=7#top", "b.test", "/b.test/z", "7#top"),
        ("c.test?id=", "c.test", "", None),
        ("d.test", "d.test", "d.test", None),
        (None, None, None, None),
    ]
    parts = [
        urls.url_host("url"),
        urls.url_path("url"),
        urls.url_parameter("url", "id"),
    ]
    result_df = frame("url string", [case[:1] for case in cases]).select("url", *parts)
    assert_rows_equal(result_df.toDF("url", "host", "path", "id"), cases)


def test_haversine_distance(frame):
    km_per_degree = 3961 * math.pi / 180 * 1.60934
    cases = [
        (0.0, 179.5, 0.0, -179.5, km_per_degree),
        (90.0, 0.0, -90.0, 0.0, 180 * km_per_degree),
        (12.3, 45.6, 12.3, 45.6, 0.0),
        (None, 0.0, 0.0, 0.0, None),
    ]
    distance = geo.haversine_distance(("a", "b"), ("c", "d"), "km")
    _assert_expression_results(
        frame, "a double, b double, c double, d double", distance, cases
    )
