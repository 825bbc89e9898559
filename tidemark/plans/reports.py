"""Write job reports to tables, which scale to any number of markets where log lines would not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tidemark.functions.dates import datetime_literal, utc_now
from tidemark.operators.unions import union_all
from tidemark.regimes import predictions
from tidemark.series import pulls
from tidemark.session import run_concurrently
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

# Reason codes for skipping a market.
INGEST_FAILED = "ingest_failed"
CHECKS_FAILED = "checks_failed"
TOO_SHORT = "too_short"
TRAINING_FAILED = "training_failed"
NO_USABLE_MODEL = "no_usable_model"
NO_MART_ROWS = "no_mart_rows"


def report_skipped(
    warehouse: Warehouse,
    markets: DataFrame,
    reason: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Append markets to `skipped_markets`, using `reason` if given or else their `reason` column.

    With a streaming `batch` label, the append is idempotent.
    """
    reason_col = lit(reason) if reason else col("reason")
    skipped = markets.withColumns(
        {"reason": reason_col, "run_at": datetime_literal(utc_now())}
    )
    table = warehouse.table("skipped_markets")
    return (table.append_once(skipped, batch) if batch else table.append(skipped)).drop(
        "run_at"
    )


def report_rejected(warehouse: Warehouse, aggregated_lines: DataFrame) -> None:
    """Append rejects from `pulls.aggregate_lines` to `rejected_lines`, skipping existing rows."""
    table = warehouse.table("rejected_lines")
    rejected = pulls.rejected_lines(aggregated_lines)
    incoming, existing = (
        df.select(struct(*table.schema.names).alias("line"))
        for df in (rejected, table.read(near=rejected))
    )
    table.append(incoming.join(existing, "line", "left_anti").select("line.*"))


def get_known_markets(warehouse: Warehouse, *extra_dfs: DataFrame) -> DataFrame:
    """Return the market IDs in the small per-market tables and `extra_dfs`, not deduplicated."""
    table_names = "markets", "series_catalog", "series_coverage", "model_artifacts"
    table_dfs = [
        table.read() for table in map(warehouse.table, table_names) if table.exists()
    ]
    return union_all([df.select("market_id") for df in [*table_dfs, *extra_dfs]])


def report_unscored(
    warehouse: Warehouse,
    known_markets: DataFrame,
    mart: DataFrame,
    models: DataFrame,
    reported: DataFrame | None = None,
) -> None:
    """Add markets lacking a usable model or mart rows to `skipped_markets`, unless `reported`."""
    sources = {"known": known_markets, "has_rows": mart, "has_model": models}
    sources["reported"] = known_markets.limit(0) if reported is None else reported
    tagged_dfs = [
        df.selectExpr("market_id", f"'{name}' as fact") for name, df in sources.items()
    ]
    reason_sql = f"""case when any(fact = 'reported') then null
        when not any(fact = 'has_model') then '{NO_USABLE_MODEL}'
        when not any(fact = 'has_rows') then '{NO_MART_ROWS}' end as reason"""
    report_skipped(
        warehouse,
        union_all(tagged_dfs).groupBy("market_id").agg(expr(reason_sql)).dropna(),
    )


def report_current_regime(warehouse: Warehouse, recent: DataFrame) -> DataFrame:
    """Overwrite `current_regime` from predictions that include each market's latest day."""
    return warehouse.table("current_regime").overwrite(
        predictions.current_regime(recent)
    )


def report_shifts(
    warehouse: Warehouse, recent: DataFrame, leave_out: DataFrame | None = None
) -> DataFrame:
    """Overwrite `regime_alerts` from predictions that include each market's latest two days."""
    alerts = predictions.build_shift_alerts(recent)
    if leave_out is not None:
        alerts = alerts.join(leave_out, "market_id", "left_anti")
    return warehouse.table("regime_alerts").overwrite(alerts)


def update_regime_reports(warehouse: Warehouse, markets: DataFrame) -> None:
    """Refresh `current_regime` and `regime_alerts` for `markets` from their stored predictions."""
    stored_predictions = warehouse.rows_of("prediction_history", markets)
    recent = materialize(predictions.get_last_two_days(stored_predictions), "recent")
    regime_table = warehouse.table("current_regime")
    alerts_table = warehouse.table("regime_alerts")
    run_concurrently(
        warehouse.spark,
        lambda: regime_table.replace(predictions.current_regime(recent), markets),
        lambda: alerts_table.replace(predictions.build_shift_alerts(recent), markets),
    )
