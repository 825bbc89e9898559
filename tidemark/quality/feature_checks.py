"""Data quality checks that a market's data must pass before training or scoring."""

from __future__ import annotations

from tidemark.quality.report import (
    NON_NEGATIVE,
    NOT_NULL,
    UNIQUE,
    WARN,
    Check,
    SeverityConfig,
)


def _not_null_checks(relation: str, *columns: str) -> list[Check]:
    return [Check(relation, column, NOT_NULL) for column in columns]


def _daily_grain_checks(relation: str, *columns: str) -> list[Check]:
    """Build checks that `obs_date` is unique and that it and `columns` are never null."""
    return [
        Check(relation, "obs_date", UNIQUE),
        *_not_null_checks(relation, "obs_date", *columns),
    ]


FEATURE_CHECKS = (
    *_not_null_checks(
        "series_history", "obs_date", "series_name", "series_id", "ingested_at"
    ),
    *_daily_grain_checks("staged_hy_oas", "obs_value"),
    Check("staged_hy_oas", "obs_value", NON_NEGATIVE),
    *_daily_grain_checks("staged_ig_oas", "obs_value"),
    Check("staged_ig_oas", "obs_value", NON_NEGATIVE),
    *_daily_grain_checks("staged_vix", "obs_value"),
    *_daily_grain_checks("staged_yield_curve", "obs_value"),
    *_daily_grain_checks("staged_ted_spread"),
    *_daily_grain_checks("spread_features", "hy_oas"),
    # Warn only: the two spreads have different holiday calendars, and the mart drops those days.
    Check("spread_features", "ig_oas", NOT_NULL, SeverityConfig(WARN)),
    *_daily_grain_checks("cross_asset_features"),
    *_daily_grain_checks(
        "regime_feature_mart",
        "hy_oas",
        "ig_oas",
        "vix",
        "yield_curve",
        "hy_oas_zscore_252d",
        "hy_oas_mom_21d",
        "hy_oas_vol_21d",
        "stress_composite",
    ),
)
