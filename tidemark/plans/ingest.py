"""Ingest provider pulls into the observation history and backfill entire series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidemark.functions.dates import datetime_literal, utc_now
from tidemark.plans import reports
from tidemark.series import history, pulls, runs
from tidemark.series.pulls import PullRules
from tidemark.session import run_concurrently
from tidemark.sources.landing import read_landed
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

_MAX_MESSAGE_LENGTH = 1000


@dataclass(frozen=True)
class LoadResult:
    """The observations and audit rows written by a load, and the outcome of each input run."""

    appended: DataFrame
    audit: DataFrame
    outcomes: DataFrame


def get_current_coverage(
    warehouse: Warehouse, near: DataFrame | None = None
) -> DataFrame:
    """Return each stored series' date range and row count, for at least the markets in `near`.

    Loads and backfills cache this in `series_coverage`, labelled with the history table's version.
    The history is scanned only on first use, or after another writer has made the cache stale.
    """
    if _is_coverage_current(warehouse):
        return warehouse.table("series_coverage").read(near)
    return materialize(history.coverage(warehouse.read("series_history")), "coverage")


def _get_history_version(warehouse: Warehouse) -> str:
    return str(warehouse.table("series_history").version())


def _is_coverage_current(warehouse: Warehouse) -> bool:
    return warehouse.table("series_coverage").has_label(_get_history_version(warehouse))


def _update_coverage(
    warehouse: Warehouse,
    new_rows: DataFrame,
    prior_coverage: DataFrame,
    was_current: bool,
) -> None:
    """Upsert coverage for the series in `new_rows`, or overwrite the table if it was stale."""
    table = warehouse.table("series_coverage")
    label = _get_history_version(warehouse)
    new_coverage = history.coverage(new_rows)
    if was_current:
        affected_coverage = prior_coverage.join(
            new_coverage, history.SERIES_KEY, "left_semi"
        )
        table.replace(
            history.merge_coverage(affected_coverage, new_coverage), label=label
        )
    else:
        table.overwrite(history.merge_coverage(prior_coverage, new_coverage), label)


def ingest(
    warehouse: Warehouse,
    lines: DataFrame,
    rules: PullRules = PullRules(),
    batch: str | None = None,
) -> LoadResult:
    """Validate landed runs, append their new observations and log each run.

    Per-series high-water marks prevent duplicates on rerun. Appended rows are labelled with the
    pending log write, so if a load is interrupted between the two writes, the next load logs it in
    full. A run is logged again only if it adds rows or its status changes. If the load itself
    raises, a failed log row with the error is written for every market in the catalog.

    `batch` labels lines that no earlier load has processed, such as a streaming micro-batch. Lines
    in it that belong to an already logged run are incomplete and cannot be validated, so they are
    reported as late and not loaded. Reads of the log and the rejected lines are pruned to the
    input's pull dates.
    """
    catalog = warehouse.require("series_catalog")
    history_table = warehouse.table("series_history").create()
    log_table = warehouse.table("ingestion_log").create()
    label = batch or log_table.next_label("load")
    coverage_was_current = _is_coverage_current(warehouse)

    def validate_runs(aggregated_lines: DataFrame) -> DataFrame:
        validation_results = pulls.validate_pulls(
            pulls.pulled_days(aggregated_lines, rules), rules
        )
        return materialize(
            runs.compute_run_outcomes(
                validation_results, pulls.find_delivery_faults(aggregated_lines)
            ),
            "outcomes",
        )

    try:
        existing_log = log_table.written(near=lines.selectExpr("pulled_at as run_at"))
        closed_runs = (
            existing_log.selectExpr("market_id", "run_at as pulled_at").distinct()
            if batch
            else None
        )
        aggregated_lines = materialize(
            pulls.aggregate_lines(lines, catalog, closed=closed_runs), "pulled-days"
        )
        outcomes, coverage, _ = run_concurrently(
            warehouse.spark,
            lambda: validate_runs(aggregated_lines),
            lambda: get_current_coverage(warehouse, near=aggregated_lines),
            lambda: reports.report_rejected(warehouse, aggregated_lines),
        )
        observations = pulls.observations(pulls.pulled_days(aggregated_lines, rules))
        new_observations = runs.select_new_observations(
            observations, outcomes, history.high_water_marks_from_coverage(coverage)
        )
        inserted = history_table.append(new_observations, label)
    except Exception as error:
        log_table.append(
            runs.build_audit_rows(
                _build_failure_outcomes(catalog, error),
                history_table.read().limit(0),
                catalog,
            ),
            "died",
        )
        raise

    appended = history_table.written(label)
    audit = runs.build_audit_rows(outcomes, appended, catalog)
    if not batch:
        already_logged = existing_log.select(
            "market_id", "run_at", "status", lit(0).alias("rows_inserted")
        )
        audit = audit.join(already_logged, already_logged.columns, "left_anti")
    audit, _ = run_concurrently(
        warehouse.spark,
        lambda: log_table.append(audit, label),
        lambda: _update_coverage(warehouse, inserted, coverage, coverage_was_current),
    )
    return LoadResult(appended, audit, outcomes)


def _build_failure_outcomes(catalog: DataFrame, error: Exception) -> DataFrame:
    failure_columns = {
        "pulled_at": datetime_literal(utc_now()),
        "status": lit(runs.FAILED),
        "error_message": lit(f"The load died: {error}"[:_MAX_MESSAGE_LENGTH]),
    }
    return catalog.select("market_id").distinct().withColumns(failure_columns)


def normalize(
    warehouse: Warehouse,
    lines: DataFrame,
    rules: PullRules = PullRules(),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse landed lines into typed daily observations, writing rejects to `rejected_lines`."""
    catalog = warehouse.require("series_catalog")
    aggregated_lines = materialize(
        pulls.aggregate_lines(lines, catalog, passthrough_columns), "pulled-days"
    )
    reports.report_rejected(warehouse, aggregated_lines)
    return pulls.observations(
        pulls.pulled_days(aggregated_lines, rules), passthrough_columns
    )


def load_landed_files(
    warehouse: Warehouse, folders: Mapping[str, str], rules: PullRules = PullRules()
) -> DataFrame:
    """Normalize one landing folder per file format and overwrite `pulled_observations`."""
    observations = normalize(
        warehouse, read_landed(warehouse.spark, folders), rules, ["file_format"]
    )
    return warehouse.table("pulled_observations").overwrite(observations)


def backfill(
    warehouse: Warehouse,
    archive: DataFrame,
    series_names: Sequence[str] = history.SPREADS,
    start: date = history.ARCHIVE_START,
) -> DataFrame:
    """Replace the full history of the pulled series and return the updated coverage.

    Rows are replaced in a single write that rewrites only the buckets containing those series.
    If `series_coverage` was up to date, reads are limited to those buckets too.
    The series are recorded in `backfills` for the scoring stream.
    """
    backfill_pulls = history.select_backfill_pulls(
        archive, warehouse.require("series_catalog"), series_names
    )
    history_table = warehouse.table("series_history").create()
    coverage_was_current = _is_coverage_current(warehouse)
    written, _ = run_concurrently(
        warehouse.spark,
        lambda: history_table.replace(
            history.build_backfill_rows(backfill_pulls, start),
            scope=backfill_pulls,
            label="backfill",
        ),
        lambda: warehouse.table("backfills").append(backfill_pulls),
    )
    coverage_table = warehouse.table("series_coverage")
    label = _get_history_version(warehouse)
    if not coverage_was_current:
        return coverage_table.overwrite(history.coverage(history_table.read()), label)
    coverage_table.replace(history.coverage(written), backfill_pulls, label)
    return coverage_table.read()
