"""Tests that training recovers synthetic regimes under any partitioning and stores the models."""

import json
import math

import numpy as np
import pytest
from tests.building import day
from tests.comparing import assert_rows_equal
from tidemark.plans.train import train
from tidemark.regimes import pooled, registry
from tidemark.regimes.sequences import pack_sequences
from tidemark.series.features import MODEL_FEATURES

SCHEMA = "market_id bigint, obs_date date, hy_oas double, " + ", ".join(
    f"{name} double" for name in MODEL_FEATURES
)


def _make_regime_rows(market_id: int, num_days: int) -> list[tuple]:
    """Generate mart rows that cycle through three regimes; `hy_oas` holds the true regime index."""
    rng = np.random.default_rng(market_id)
    regimes = np.arange(num_days) // 40 % 3
    values = rng.normal(regimes[:, None] * 2.0, 1.0, (num_days, 6))
    values[:, 5] = (values[:, 0] + values[:, 2]) / 2
    return [(market_id, day(n), float(regimes[n]), *values[n]) for n in range(num_days)]


def test_untrainable_markets_are_reported_without_blocking_others(
    frame, empty_warehouse
):
    non_finite_rows = [(*row[:-1], float("inf")) for row in _make_regime_rows(2, 30)]
    constant_rows = [(4, day(n), 1.0, *[0.1] * 6) for n in range(9)]
    mart_df = frame(
        SCHEMA,
        _make_regime_rows(1, 3)
        + non_finite_rows
        + _make_regime_rows(3, 2)
        + constant_rows,
    )
    assert_rows_equal(train(empty_warehouse, mart_df).select("market_id"), [(1,), (4,)])
    assert (
        registry.get_scoring_models(empty_warehouse.read("model_artifacts")).count()
        == 2
    )
    skipped_df = empty_warehouse.read("skipped_markets").drop("run_at")
    assert_rows_equal(skipped_df, [(2, "training_failed"), (3, "too_short")])


def test_empty_mart_produces_no_pooled_model(frame):
    assert pooled.summarize_model(pooled.fit_pooled(frame(SCHEMA, []))).collect() == []
