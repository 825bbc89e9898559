"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.functions.dates import datetime_literal, utc_now
from tidemark.plans import refresh, reports
from tidemark.plans.build import build_and_check
from tidemark.plans.ingest import backfill, ingest
from tidemark.plans.score import rescore_markets, score
from tidemark.plans.train import train
from tidemark.queries import discover_queries
from tidemark.regimes.training import TrainingRules
from tidemark.schemas import TABLES
from tidemark.series import runs
from tidemark.session import create_session
from tidemark.sources.landing import FORMAT_OPTIONS, read_landed
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import regimes, series
from tidemark.streaming.batches import StreamConfig, read_file_stream

CliOptions = argparse.Namespace

# Maps each stream name to its start function and source table.
_STREAMS = {
    "ingest": (series.ingest_pulls, "landed_observations"),
    "staged-series": (series.maintain_staged_series, "series_history"),
    "feature-mart": (series.maintain_feature_mart, "series_history"),
    "daily-means": (series.maintain_daily_means, "intraday_quotes"),
    "score": (regimes.score_arriving_days, "regime_feature_mart"),
    "rollover": (regimes.score_with_arriving_models, "regime_feature_mart"),
    "standings": (regimes.maintain_standings, "prediction_history"),
}


def _print_result(title: str, df: DataFrame) -> None:
    """Print a title and the first rows of a DataFrame."""
    print(title)
    df.show(truncate=100)


def _read_landed_observations(warehouse: Warehouse, options: CliOptions) -> DataFrame:
    dirs_by_format = {
        fmt: getattr(options, fmt) for fmt in FORMAT_OPTIONS if getattr(options, fmt)
    }
    if dirs_by_format:
        return read_landed(warehouse.spark, dirs_by_format)
    return warehouse.require("landed_observations")


def _build_training_rules(options: CliOptions) -> TrainingRules:
    return TrainingRules(
        selection_restarts=options.selection_restarts,
        final_restarts=options.final_restarts,
        criterion=options.criterion,
    )


def _ingest(warehouse: Warehouse, options: CliOptions) -> None:
    """Validate landed pulls, append their new observations and log every run."""
    result = ingest(warehouse, _read_landed_observations(warehouse, options))
    failed_markets_df = runs.markets_with_failed_last_run(result.outcomes)
    reports.report_skipped(warehouse, failed_markets_df, reports.INGEST_FAILED)
    aggregations = [
        count("*").alias("runs"),
        F.sum("rows_inserted").alias("rows_inserted"),
    ]
    _print_result("Runs logged", result.audit.groupBy("status").agg(*aggregations))


def _backfill(warehouse: Warehouse, options: CliOptions) -> None:
    """Replace the stored history of the two spreads with the pulls in archive_pulls."""
    archive_df = warehouse.require("archive_pulls")
    if options.series:
        archive_df = archive_df.filter(archive_df["series_id"].isin(options.series))
    if options.rescore:
        _print_result(
            "Days",
            refresh.backfill_and_rescore(warehouse, archive_df)
            .groupBy("change")
            .count(),
        )
    elif options.rescore_pulled:
        scored_counts_df = (
            refresh.backfill_markets(warehouse, archive_df).groupBy("market_id").count()
        )
        _print_result("Days scored", warehouse.unkeyed(scored_counts_df))
    else:
        backfill(warehouse, archive_df)
    _print_result(
        "Series coverage", warehouse.unkeyed(warehouse.read("series_coverage"))
    )


def _build(warehouse: Warehouse, _options: CliOptions) -> None:
    """Rebuild the feature mart and run the data quality checks for every layer."""
    result = build_and_check(warehouse)
    reports.report_skipped(warehouse, result.failing_markets, reports.CHECKS_FAILED)
    _print_result("Checks", result.check_results.groupBy("status").count())


def _train(warehouse: Warehouse, options: CliOptions) -> None:
    """Train a model for every market in the mart and store it as a new version."""
    models_df = train(
        warehouse,
        warehouse.require("regime_feature_mart"),
        _build_training_rules(options),
    )
    _print_result(
        "Models stored", models_df.groupBy("n_components", "converged").count()
    )


def _score(warehouse: Warehouse, options: CliOptions) -> None:
    """Score the mart's new days with each market's latest model."""
    result = score(
        warehouse, warehouse.require("regime_feature_mart"), options.full_refresh
    )
    _print_result("Days scored", result.written.groupBy("regime_label").count())
    _print_result(
        "Current regimes", warehouse.unkeyed(warehouse.read("current_regime"))
    )


def _rescore(warehouse: Warehouse, options: CliOptions) -> None:
    """Replace the predictions of the given markets, reading and writing only their buckets."""
    warehouse.require("regime_feature_mart")
    markets_df = warehouse.spark.createDataFrame(options.markets, "bigint").toDF(
        "market_id"
    )
    _print_result(
        "Days scored",
        rescore_markets(warehouse, markets_df).groupBy("market_id").count(),
    )


def _retrain(warehouse: Warehouse, options: CliOptions) -> None:
    """Retrain on the existing mart, rebuild the predictions and alert on regime shifts."""
    mart_df = warehouse.require("regime_feature_mart")
    result = refresh.retrain(
        warehouse, mart_df, _build_training_rules(options), not options.keep_history
    )
    _print_result(
        "Regime shifts", warehouse.unkeyed(result.alerts.select("market_id", "message"))
    )


def _run(warehouse: Warehouse, options: CliOptions) -> None:
    """Run the scheduled job: ingest, build and check, then score and alert, or retrain and rescore."""
    landed_df = _read_landed_observations(warehouse, options)
    if options.mode == "daily":
        alerts_df = refresh.run_daily_refresh(warehouse, landed_df).alerts
        _print_result(
            "Regime shifts", warehouse.unkeyed(alerts_df.select("market_id", "message"))
        )
    else:
        rules = _build_training_rules(options)
        outcomes_df = refresh.ingest_and_retrain(
            warehouse, landed_df, rules, not options.keep_history
        )
        _print_result("Markets", outcomes_df.groupBy("outcome").count())


def _stream(warehouse: Warehouse, options: CliOptions) -> None:
    """Run a streaming query that updates a table from new files in a directory."""
    start_stream, source_table = _STREAMS[options.name]
    source_df = read_file_stream(
        warehouse.spark, options.source, source_table, options.format
    )
    checkpoint_dir = (
        options.checkpoint or f"{warehouse.root}/checkpoints/{options.name}"
    )
    if (options.name == "rollover") != bool(options.models):
        raise SystemExit("--models goes with the stream rollover, and with no other")
    if options.models:
        models_df = read_file_stream(
            warehouse.spark, options.models, "model_artifacts", options.format
        )
        start_stream = partial(start_stream, model_rows=models_df)
    start_stream(
        warehouse, source_df, StreamConfig(checkpoint_dir, options.every)
    ).awaitTermination()


def _query(warehouse: Warehouse, options: CliOptions) -> None:
    """Run a predefined read-only query, or list the available queries."""
    if options.name is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    result_df = warehouse.unkeyed(
        discover_queries()[options.name](warehouse.spark, warehouse.root)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _print_result(options.name, result_df)


def _show_table(warehouse: Warehouse, options: CliOptions) -> None:
    """Print the first rows of a table."""
    _print_result(
        options.table,
        warehouse.unkeyed(warehouse.read(options.table)).filter(options.where),
    )


def _compact(warehouse: Warehouse, options: CliOptions) -> None:
    """Compact a table into a single version, so that earlier versions are no longer needed."""
    warehouse.compact(options.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Credit-market regime detection."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI that holds the tables"
    )
    parser.add_argument(
        "--base", help="read-only folder of <table>.parquet data to start from"
    )
    parser.add_argument(
        "--buckets", type=int, help="hash buckets of a new warehouse's tables"
    )
    parser.add_argument(
        "--one-market",
        action="store_const",
        const=True,
        help="start one without any market_id",
    )
    parser.add_argument(
        "--strict", action="store_true", help="exit with 1 if a market is left out"
    )
    parser.add_argument("--quiet", action="store_true", help="don't log every write")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *parents: argparse.ArgumentParser):
        help_text = job.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    landing_args = argparse.ArgumentParser(add_help=False)
    for name in FORMAT_OPTIONS:
        landing_args.add_argument(
            f"--{name}",
            metavar="FOLDER",
            help=f"read {name} pulls, not landed_observations",
        )
    defaults = TrainingRules()
    training_args = argparse.ArgumentParser(add_help=False)
    training_args.add_argument(
        "--selection-restarts", type=int, default=defaults.selection_restarts
    )
    training_args.add_argument(
        "--final-restarts", type=int, default=defaults.final_restarts
    )
    training_args.add_argument(
        "--criterion", choices=["bic_scaled", "bic"], default=defaults.criterion
    )
    rescoring_args = argparse.ArgumentParser(add_help=False)
    rescoring_args.add_argument(
        "--keep-history",
        action="store_true",
        help="after training, score only the new days",
    )

    run_parser = add_command("run", _run, landing_args, training_args, rescoring_args)
    run_parser.add_argument("--mode", choices=["daily", "retrain"], default="daily")
    add_command("ingest", _ingest, landing_args)
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--series", nargs="+", metavar="series_id", help="only these pulls"
    )
    rescore_group = backfill_parser.add_mutually_exclusive_group()
    rescore_group.add_argument(
        "--rescore",
        action="store_true",
        help="then rebuild the mart and all predictions",
    )
    rescore_group.add_argument(
        "--rescore-pulled",
        action="store_true",
        help="the same for the pulled markets alone",
    )
    add_command("build", _build)
    add_command("train", _train, training_args)
    add_command("score", _score).add_argument(
        "--full-refresh",
        action="store_true",
        help="replace all predictions of the scored markets",
    )
    add_command("rescore", _rescore).add_argument(
        "markets", type=int, nargs="+", metavar="market_id"
    )
    add_command("retrain", _retrain, training_args, rescoring_args)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--models", help="for rollover, the folder in which new models arrive"
    )
    stream_parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    stream_parser.add_argument(
        "--checkpoint", help="folder for progress; by default in the warehouse"
    )
    stream_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", nargs="?", choices=discover_queries(), metavar="name"
    )
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    show_parser = add_command("show", _show_table)
    show_parser.add_argument("table", choices=TABLES)
    show_parser.add_argument("--where", default="true", help="an SQL condition")
    add_command("compact", _compact).add_argument("table", choices=TABLES)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    warehouse = Warehouse.open(
        create_session(),
        options.warehouse,
        options.base,
        options.buckets,
        options.one_market,
    )
    started_at = datetime_literal(utc_now())
    options.job(warehouse, options)

    skipped_df = warehouse.read("skipped_markets").filter(col("run_at") >= started_at)
    if skipped_df.isEmpty():
        return 0
    _print_result(
        "Markets left out, listed in skipped_markets",
        skipped_df.groupBy("reason").count(),
    )
    return 1 if options.strict else 0
