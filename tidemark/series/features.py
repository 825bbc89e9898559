"""Feature layers, from aligned series to the feature mart used by the model.

A market's date spine is the set of dates with a high-yield spread. Window lengths are measured in
spine rows, and the other series are matched on exactly those dates. All windows share a single
shuffle by market, at which point each market has at most one row per date.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tidemark.functions.arithmetic import positive_ratio
from tidemark.functions.columns import exclude_names
from tidemark.operators import rolling
from tidemark.series import staging

MARKET_KEY = ["market_id"]

# One trading year of rows, after which every rolling window is full.
WARM_UP_ROWS = 252

# Input features of the regime model, in the order it expects.
MODEL_FEATURES = (
    "hy_oas_zscore_252d",
    "ig_oas_zscore_252d",
    "vix_zscore_252d",
    "hy_oas_mom_21d",
    "hy_oas_vol_21d",
    "stress_composite",
)

# Mart columns: the key, the required (non-null) series levels, and the derived features.
MART_LEVELS = ("hy_oas", "ig_oas", "vix", "yield_curve")
MART_COLUMNS = (
    "market_id",
    "obs_date",
    *MART_LEVELS,
    "hy_ig_spread_ratio",
    "hy_oas_zscore_252d",
    "ig_oas_zscore_252d",
    "vix_zscore_252d",
    "hy_oas_mom_21d",
    "hy_oas_mom_63d",
    "vix_mom_21d",
    "yield_curve_mom_21d",
    "hy_oas_vol_21d",
    "hy_oas_vol_63d",
    "stress_composite",
)

# Rolling-window features. A trading month has 21 rows, a quarter 63 and a year 252.
_SPREAD_WINDOWS = {
    "hy_oas_mom_21d": rolling.momentum("hy_oas", 21),
    "hy_oas_mom_63d": rolling.momentum("hy_oas", 63),
    "hy_oas_zscore_252d": rolling.zscore("hy_oas", 252),
    "ig_oas_zscore_252d": rolling.zscore("ig_oas", 252),
    "hy_oas_vol_21d": rolling.volatility("hy_oas", 21),
    "hy_oas_vol_63d": rolling.volatility("hy_oas", 63),
    "hy_oas_avg_63d": rolling.mean("hy_oas", 63),
    "hy_oas_avg_252d": rolling.mean("hy_oas", 252),
}

_CROSS_ASSET_WINDOWS = {
    "vix_zscore_252d": rolling.zscore("vix", 252),
    "vix_mom_21d": rolling.momentum("vix", 21),
    "yield_curve_mom_21d": rolling.momentum("yield_curve", 21),
}

_SPREAD_COLUMNS = (
    *MARKET_KEY,
    "obs_date",
    "hy_oas",
    "ig_oas",
    "hy_ig_spread_ratio",
    *_SPREAD_WINDOWS,
)
_OTHER_SERIES = ("vix", "yield_curve", "ted_spread")
_CROSS_ASSET_COLUMNS = (
    *_SPREAD_COLUMNS,
    *_OTHER_SERIES,
    *_CROSS_ASSET_WINDOWS,
    "stress_composite",
)

_WINDOWS = {
    **_SPREAD_WINDOWS,
    **_CROSS_ASSET_WINDOWS,
    "warmed_up": rolling.warmed_up(WARM_UP_ROWS),
}


def _compute_spine_features(aligned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the requested columns for each spine row, computing only the requested windows."""
    derived = {
        "hy_ig_spread_ratio": positive_ratio("hy_oas", "ig_oas"),
        "stress_composite": (col("hy_oas_zscore_252d") + col("vix_zscore_252d")) / 2,
    }
    windows = {name: window for name, window in _WINDOWS.items() if name in columns}
    spine = aligned.filter(col("hy_oas").isNotNull())
    return rolling.add_rolling_features(spine, MARKET_KEY, "obs_date", windows).select(
        [derived[name].alias(name) if name in derived else name for name in columns]
    )


def spread_features(aligned: DataFrame) -> DataFrame:
    """Return both spreads with their ratio, momentum, z-scores, volatility and rolling means."""
    return _compute_spine_features(aligned, _SPREAD_COLUMNS)


def cross_asset_features(aligned: DataFrame) -> DataFrame:
    """Return `spread_features` plus the other three series, their features and a stress index."""
    return _compute_spine_features(aligned, _CROSS_ASSET_COLUMNS)


def build_feature_vectors(
    aligned: DataFrame, filter_col: str | None = None
) -> DataFrame:
    """Return the rows after the warm-up period that have all required levels and model features.

    Incomplete rows still count towards the warm-up. If `filter_col` names a boolean column, only
    rows where it is true are returned; the others are used only as input to the rolling windows.
    """
    flag_cols = ["warmed_up", filter_col] if filter_col else ["warmed_up"]
    features = _compute_spine_features(aligned, [*MART_COLUMNS, *flag_cols]).filter(
        " and ".join(flag_cols)
    )
    is_complete = " and ".join(
        f"{name} is not null" for name in (*MART_LEVELS, *MODEL_FEATURES)
    )
    # A plain filter would duplicate each feature expression, making the generated method too large
    # for the JVM to compile. A generator that emits zero or one row drops the same rows.
    vector = inline(when(expr(is_complete), array(struct(*MODEL_FEATURES))))
    return features.select(*exclude_names(MART_COLUMNS, MODEL_FEATURES), vector).select(
        *MART_COLUMNS
    )


def feature_mart(history: DataFrame) -> DataFrame:
    """Build one complete, post-warm-up feature vector per market and date from the history."""
    return build_feature_vectors(staging.align_series(history, MART_LEVELS))


def apply_to_single_market(
    transform: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Apply a transformation, such as `feature_mart`, to tables that have no `market_id`."""
    keyed_tables = (df.withColumn("market_id", lit(0).cast("bigint")) for df in tables)
    return transform(*keyed_tables).drop("market_id")


def build_layers(aligned: DataFrame) -> dict[str, DataFrame]:
    """Return the staging and intermediate layers, keyed by name."""
    staged = {
        f"staged_{name}": staging.select_series(aligned, name).withColumnRenamed(
            name, "obs_value"
        )
        for name in staging.SERIES_NAMES
    }
    cross_asset = cross_asset_features(aligned)
    return {
        **staged,
        "spread_features": cross_asset.select(*_SPREAD_COLUMNS),
        "cross_asset_features": cross_asset,
    }
