"""Build the feature mart from the stored history and run data quality checks on every layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.operators import scaling
from tidemark.quality import report
from tidemark.quality.feature_checks import FEATURE_CHECKS
from tidemark.series import features, staging
from tidemark.session import estimate_partitions, run_concurrently
from tidemark.sources import files
from tidemark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BuildResult:
    """The written mart, its check results, and the markets with error-level check failures."""

    mart: DataFrame
    check_results: DataFrame
    failing_markets: DataFrame


def register_layer_views(warehouse: Warehouse) -> None:
    """Register the staging and intermediate layers of the current history as temporary views."""
    aligned_df = staging.align_series(warehouse.require("series_history"))
    for name, layer_df in features.build_layers(aligned_df).items():
        layer_df.createOrReplaceTempView(name)


def build_mart(warehouse: Warehouse) -> DataFrame:
    """Run a full refresh of the mart and return the written table."""
    features_df = features.feature_mart(warehouse.require("series_history"))
    return warehouse.table("regime_feature_mart").overwrite(features_df, "build")


def rebuild_markets(warehouse: Warehouse, markets_df: DataFrame) -> DataFrame:
    """Replace the given markets' rows in the mart and return the new rows.

    Only those markets' buckets of the history and the mart are read or written. If a market's
    history has become too short, all of its mart rows are deleted.
    """
    market_ids_df = markets_df.select("market_id")
    warehouse.require("regime_feature_mart")
    features_df = features.feature_mart(
        warehouse.rows_of("series_history", market_ids_df)
    )
    return warehouse.table("regime_feature_mart").replace(
        features_df, market_ids_df, "build"
    )


def build_and_check(warehouse: Warehouse) -> BuildResult:
    """Rebuild the mart, run every check for every market and overwrite `check_results`.

    A single scan stages the history and counts its row-level check failures. The result is cached,
    partitioned by market, so the mart's windows and the checks on all eight layers can reuse it
    without another shuffle.
    """
    history_df = warehouse.require("series_history")
    failure_counts = [report.count_row_check_failures(FEATURE_CHECKS, "series_history")]
    # Cached partitions are never coalesced, and the session default is sized for the largest table.
    num_partitions = estimate_partitions(
        warehouse.spark, files.get_scan_bytes(history_df)
    )
    staged_df = staging.align_series(history_df, tallies=failure_counts)
    aligned_df = staged_df.repartition(num_partitions, "market_id").persist()
    mart_table = warehouse.table("regime_feature_mart")
    try:
        layers, mart_df, _ = run_concurrently(
            warehouse.spark,
            lambda: features.build_layers(aligned_df),
            lambda: mart_table.overwrite(
                features.build_feature_vectors(aligned_df), "build"
            ),
            # Start populating the cache while the two large query plans above are being built.
            aligned_df.count,
        )
        relations = {
            "series_history": aligned_df,
            **layers,
            "regime_feature_mart": mart_df,
        }
        checks_df = report.run_checks(relations, FEATURE_CHECKS, features.MARKET_KEY)
        results_df = warehouse.table("check_results").overwrite(checks_df, "build")
    finally:
        aligned_df.unpersist()
    return BuildResult(
        mart_df,
        results_df,
        report.find_groups_with_errors(results_df, features.MARKET_KEY),
    )


def standardize_mart(warehouse: Warehouse, mart_df: DataFrame) -> DataFrame:
    """Standardize each market's model features to zero mean and unit variance.

    The fitted statistics are saved to `feature_scalers`, so the same scaling can be applied to
    other rows or inverted.
    """
    feature_cols = features.MODEL_FEATURES
    fitted_df = scaling.fit_scalers(mart_df, features.MARKET_KEY, feature_cols)
    scalers_df = warehouse.table("feature_scalers").overwrite(fitted_df, "build")
    features_df = mart_df.select(*features.MARKET_KEY, "obs_date", *feature_cols)
    return scaling.scale(features_df, scalers_df, features.MARKET_KEY, feature_cols)
