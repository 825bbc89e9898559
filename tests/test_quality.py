"""Tests for the options and edge cases of the data quality checks."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.building import at
from tests.comparing import assert_rows_equal
from tidemark.quality import comparisons, group_checks, order_checks, report, row_checks
from tidemark.quality.report import Check, SeverityConfig


def _make_single_column_df(frame, *values, name="x", data_type="int"):
    return frame(f"{name} {data_type}", [(value,) for value in values])


def test_range_checks_allow_nulls_and_respect_bounds(frame):
    df = _make_single_column_df(frame, -1, 0, 1, 2, 3, None)
    assert_rows_equal(df.filter(row_checks.is_out_of_range("x", 0, 2)), [(-1,), (3,)])
    assert_rows_equal(
        df.filter(row_checks.is_out_of_range("x", 0, inclusive=False)), [(-1,), (0,)]
    )
    assert df.filter(row_checks.is_out_of_range("x")).isEmpty()
    assert_rows_equal(df.filter(row_checks.violates_rule(col("x") < 3)), [(3,)])


def test_nulls_count_as_duplicates_only_in_unique_combination(frame):
    df = _make_single_column_df(frame, None, None, 1, 1, 2)
    assert_rows_equal(group_checks.unique(df, "x"), [(1, 2)])
    assert_rows_equal(group_checks.unique_combination(df, ["x"]), [(1, 2), (None, 2)])
    assert_rows_equal(group_checks.accepted_values(df, "x", [1]), [(2, 1)])


def test_empty_table_fails_only_at_least_one_check(frame):
    empty_df = _make_single_column_df(frame, data_type="date")
    assert_rows_equal(group_checks.at_least_one(empty_df, "x"), [(0,)])
    assert group_checks.not_constant(empty_df, "x").isEmpty()
    assert group_checks.not_null_proportion(empty_df, "x", 0.5).isEmpty()
    assert group_checks.recency(empty_df, "x", "day", 1).isEmpty()


def test_not_null_proportion_passes_at_threshold(frame):
    df = _make_single_column_df(frame, None, *range(19))
    assert group_checks.not_null_proportion(df, "x", 0.95).isEmpty()
    assert_rows_equal(
        group_checks.not_null_proportion(df, "x", 0.5, at_most=0.9), [(20, 0.95)]
    )


def test_recency_with_and_without_ignore_time(frame):
    df = _make_single_column_df(frame, at(1), at(-50), data_type="timestamp_ntz")
    assert group_checks.recency(df, "x", "day", 1, at(25)).isEmpty()
    assert_rows_equal(
        group_checks.recency(df, "x", "hour", 24, at(26)), [(at(1), at(2))]
    )
    assert group_checks.recency(df, "x", "day", 1, at(47), ignore_time=True).isEmpty()


def test_sequential_values_on_integers_and_timestamps(frame):
    numbers_df = _make_single_column_df(frame, 8, 2, 4, 4, 4, 10, None)
    assert_rows_equal(
        order_checks.sequential_values(numbers_df, "x", 2), [(4, 4), (4, 4), (8, 4)]
    )
    hours_df = _make_single_column_df(
        frame, at(0), at(1), at(3), data_type="timestamp_ntz"
    )
    gaps_df = order_checks.sequential_values(hours_df, "x", unit="hour")
    assert_rows_equal(gaps_df, [(datetime(2024, 7, 1, 3), datetime(2024, 7, 1, 1))])


@pytest.mark.parametrize(
    ("gaps", "allow_zero_length", "failing_starts"),
    [
        ("allowed", False, [5, 8]),
        ("allowed", True, [5]),
        ("not_allowed", True, [2, 5]),
        ("required", True, [0, 5]),
    ],
)
def test_exclusive_ranges(frame, gaps, allow_zero_length, failing_starts):
    df = frame("low int, high int", [(8, 8), (0, 2), (5, 9), (2, 4)])
    violations_df = order_checks.exclusive_ranges(
        df, "low", "high", (), gaps, allow_zero_length
    )
    assert sorted(row.low for row in violations_df.collect()) == failing_starts


def test_exclusive_ranges_rejects_unknown_gaps_option(frame):
    with pytest.raises(ValueError, match="gaps must be"):
        order_checks.exclusive_ranges(
            frame("a int, b int", []), "a", "b", gaps="sometimes"
        )


def test_relationships_filter_both_sides_and_ignore_null_keys(frame):
    child_df = _make_single_column_df(frame, 1, 2, 2, 3, 4, None)
    parent_df = _make_single_column_df(frame, 1, 1, 2, None)
    orphans_df = comparisons.relationships_where(
        child_df, "x", parent_df, "x", "x <> 4", "x <> 2"
    )
    assert_rows_equal(orphans_df, [(2,), (2,), (3,)])


def test_row_count_checks_and_failure_counts(frame):
    df_a = _make_single_column_df(frame, 1, 1, 1, 2, 3, None)
    df_b = _make_single_column_df(frame, 1, 2, 4, None, None)
    assert (
        comparisons.get_failure_count(
            comparisons.equal_rowcount(df_a, df_b, ["x"]), "diff_count"
        )
        == 3
    )
    missing_as_zero_df = comparisons.equal_rowcount(
        df_a, df_b, ["x"], missing_as_zero=True
    )
    assert comparisons.get_failure_count(missing_as_zero_df, "diff_count") == 5
    delta_df = comparisons.fewer_rows_than(df_a, df_b, ["x"]).select(
        "x", "row_count_delta"
    )
    assert_rows_equal(delta_df, [(1, 2), (2, 1), (3, 0), (4, 0), (None, 0)])
    assert_rows_equal(
        comparisons.equal_rowcount(df_a, df_b.limit(0)), [(6, 0, 6, True)]
    )


def test_cardinality_equality_compares_differently_named_columns(frame):
    df_a = _make_single_column_df(frame, 1, 1, 2, None)
    df_b = _make_single_column_df(frame, 1, 2, 3, None, name="y")
    diff_df = comparisons.cardinality_equality(df_a, "x", df_b, "y")
    assert_rows_equal(diff_df, [(1, "a", 2), (1, "b", 1), (3, "b", 1)])


def test_equality_compares_distinct_rows_at_given_precision(frame):
    df_a = frame(
        "id int, x double, note string",
        [(1, 1.00004, "a"), (2, None, "b"), (2, None, "b")],
    )
    df_b = frame("X double, id int", [(1.00001, 1), (None, 2)])
    assert comparisons.equality(df_a, df_b, exclude=["NOTE"], precision=4).isEmpty()
    diff_df = comparisons.equality(df_a, df_b, compare=["id", "x"], precision=8)
    assert_rows_equal(diff_df, [("a_minus_b", 1, 1.00004), ("b_minus_a", 1, 1.00001)])
    with pytest.raises(ValueError, match="columns differ"):
        comparisons.equality(df_a, df_b)
    with pytest.raises(ValueError, match="not both"):
        comparisons.equality(df_a, df_b, compare=["id"], exclude=["note"])


def test_run_checks_reports_status_per_check_and_group(frame):
    rows = [(1, 1, -1), (1, 1, -1), (1, 1, None), (1, None, 5), (1, None, 6), (2, 1, 1)]
    relations = {
        "t": frame("g int, a int, b int", rows),
        "u": frame("g int, c int", [(3, 9)]),
    }
    checks = [
        Check("t", "a", "unique"),
        Check("t", "b", "unique", where="b > 0"),
        Check("t", "a", "not_null", SeverityConfig(warn_if="> 1", error_if="> 2")),
        Check("t", "b", "non_negative", SeverityConfig("warn")),
        Check(
            "u",
            "c",
            "small",
            condition=lambda name: row_checks.is_out_of_range(name, high=8),
        ),
        Check(
            "t",
            "b",
            "varies",
            violations=partial(group_checks.not_constant, groups=["g"]),
        ),
    ]
    results_df = report.run_checks(relations, checks, ["g"])
    assert results_df.count() == 18
    assert_rows_equal(
        results_df.filter("failures > 0 or status <> 'pass'"),
        [
            (1, "t", "a", "unique", 1, "error"),
            (1, "t", "a", "not_null", 2, "warn"),
            (1, "t", "b", "non_negative", 2, "warn"),
            (2, "t", "b", "varies", 1, "error"),
            (3, "u", "c", "small", 1, "error"),
        ],
    )
    other_checks_df = results_df.filter("check_name <> 'unique'")
    assert_rows_equal(
        report.find_groups_with_errors(other_checks_df, ["g"]), [(2,), (3,)]
    )
    assert_rows_equal(
        report.run_checks(relations, checks[:1]), [("t", "a", "unique", 1, "error")]
    )


def test_rejects_invalid_check_definitions():
    with pytest.raises(ValueError, match="have a condition"):
        Check("t", "a", "tidy")
    with pytest.raises(ValueError, match="severity"):
        SeverityConfig("fatal")
