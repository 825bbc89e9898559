"""Tests comparing ordered operators with reference loops, on daily and block-partitioned sequences."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.building import day
from tests.comparing import assert_rows_equal
from tidemark.operators import ordered, rolling

ORDER_TYPES = [
    pytest.param("date", day, id="by-date"),
    pytest.param("bigint", int, id="in-blocks"),
]


def _make_sequences() -> dict:
    rng = np.random.default_rng(1)
    noisy = [
        None if rng.random() < 0.15 else float(value) for value in rng.normal(4, 1, 260)
    ]
    return {
        "noisy": noisy[:100] + [None] * 45 + noisy[100:],
        "spiked": [0.1] * 50 + [1e12] + [0.1] * 95 + [0.1001] + [0.1] * 50,
        "huge": [3e100, -1e100, 2e100],
        None: [None, 1.0, 2.0, 3.0],
        "single": [7.0],
    }


def _lagged_difference(values, index, lag):
    pair = values[index], values[index - lag] if index >= lag else None
    return None if None in pair else pair[0] - pair[1]


def _expected_statistics(values, index, window_size) -> tuple:
    window_indices = range(max(index - window_size + 1, 0), index + 1)
    window = [values[i] for i in window_indices if values[i] is not None]
    diffs = [
        diff
        for i in window_indices
        if (diff := _lagged_difference(values, i, 1)) is not None
    ]
    has_zscore = values[index] is not None and len(set(window)) > 1
    return (
        _lagged_difference(values, index, window_size),
        statistics.mean(window) if window else None,
        statistics.stdev(diffs) if len(diffs) > 1 else None,
        (
            (values[index] - statistics.mean(window)) / statistics.stdev(window)
            if has_zscore
            else None
        ),
    )


def _make_sequences_df(frame, order_type, to_order_value):
    rows = [
        (key, to_order_value(3 * i), v)
        for key, values in _make_sequences().items()
        for i, v in enumerate(values)
    ]
    return frame(f"key string, place {order_type}, value double", rows).repartition(4)


@pytest.mark.parametrize(("order_type", "place"), ORDER_TYPES)
def test_rolling_statistics_match_reference(frame, order_type, place):
    lengths = (1, 3, 40)
    feature_fns = (rolling.momentum, rolling.mean, rolling.volatility, rolling.zscore)
    features = {
        f"{fn.__name__}_{n}": fn("value", n) for n in lengths for fn in feature_fns
    }
    expected = [
        (
            key,
            place(3 * i),
            value,
            *(x for n in lengths for x in _expected_statistics(values, i, n)),
        )
        for key, values in _make_sequences().items()
        for i, value in enumerate(values)
    ]
    df = _make_sequences_df(frame, order_type, place)
    assert_rows_equal(
        rolling.add_rolling_features(df, ["key"], "place", features, block_rows=17),
        expected,
    )


def test_input_without_partition_keys_is_one_sequence(frame):
    df = frame("step int, value int", [(3, 3), (1, 1), (2, 2)])
    result_df = rolling.add_rolling_features(
        df, [], "step", {"z": rolling.zscore("value", 252)}, 2
    )
    assert_rows_equal(result_df, [(1, 1, None), (2, 2, 0.5**0.5), (3, 3, 1.0)])


def test_rejects_zero_length_window(frame):
    with pytest.raises(ValueError, match="at least one row"):
        rolling.add_rolling_features(
            frame("step int", []), [], "step", {"m": rolling.mean("step", 0)}
        )


@pytest.mark.parametrize(("order_type", "place"), ORDER_TYPES)
def test_forward_fill_has_unbounded_lookback(frame, order_type, place):
    expected = []
    for key, values in _make_sequences().items():
        last_non_null = None, None
        for index, value in enumerate(values):
            last_non_null = (
                last_non_null if value is None else (value, place(3 * index))
            )
            expected.append((key, place(3 * index), value, *last_non_null))
    df = _make_sequences_df(frame, order_type, place)
    assert_rows_equal(
        rolling.forward_fill(df, ["key"], "place", "value", block_rows=7), expected
    )


@pytest.mark.parametrize(("order_type", "place"), ORDER_TYPES)
def test_warm_up_counts_rows_with_nulls(frame, order_type, place):
    expected = [
        (key, place(3 * index), value, index >= 3)
        for key, values in _make_sequences().items()
        for index, value in enumerate(values)
    ]
    df = _make_sequences_df(frame, order_type, place)
    features = {"warm": rolling.warmed_up(3)}
    assert_rows_equal(
        rolling.add_rolling_features(df, ["key"], "place", features, block_rows=5),
        expected,
    )


def test_row_numbers_are_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ordered.number_rows(spark.range(5000).repartition(7), [desc("id")])
    assert numbered.count == 5000 and len(numbered.rows.inputFiles()) > 1
    assert numbered.rows.filter(col(ordered.POSITION_COL) != 4999 - col("id")).isEmpty()


@pytest.mark.parametrize(
    ("lengths", "sorts"), [((33, 66, 132), 3), ((3, 40, 50, 120), 5)]
)
def test_windows_with_divisible_lengths_share_sorts(frame, capsys, lengths, sorts):
    feature_fns = (rolling.momentum, rolling.mean, rolling.volatility, rolling.zscore)
    features = {
        f"{fn.__name__}_{n}": fn("value", n) for n in lengths for fn in feature_fns
    }
    result_df = rolling.add_rolling_features(
        _make_sequences_df(frame, "date", day), ["key"], "place", features
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Sort [") == sorts
    expected = [
        (
            key,
            day(3 * i),
            value,
            *(x for n in lengths for x in _expected_statistics(values, i, n)),
        )
        for key, values in _make_sequences().items()
        for i, value in enumerate(values)
    ]
    assert_rows_equal(result_df, expected)
