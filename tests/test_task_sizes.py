"""Tests that larger inputs produce more tasks, not larger ones, under Spark's default settings."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tidemark.plans import build
from tidemark.queries import quotes
from tidemark.sources.warehouse import Warehouse, read_table
from tidemark.streaming.batches import read_file_stream

TABLES = {
    "series_history": [
        "id div 1200 as market_id",
        "date_from_unix_date(int(id div 4 % 300)) as obs_date",
        "array('hy_oas', 'ig_oas', 'vix', 'yield_curve')[int(id % 4)] as series_name",
        "'a' as series_id",
        "rand(0) as obs_value",
        "timestamp_ntz '2024-01-01' as ingested_at",
    ],
    "intraday_quotes": [
        "string(id div 1200) as series_id",
        "timestampadd(second, id, timestamp_ntz '2024-01-01') as quoted_at",
        "rand(0) as quote_value",
        "timestamp_ntz '2024-02-01' as received_at",
    ],
}


@pytest.fixture
def session(spark):
    """Return a session with parallelism 1 and a task size limit scaled to the test tables."""
    new_session = spark.newSession()
    new_session.conf.set("spark.tidemark.taskBytes", "128k")
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    new_session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    new_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return new_session


def _write(session, data_dir, table: str, num_files: int) -> str:
    df = session.range(0, 2400 * num_files, 1, num_files).selectExpr(*TABLES[table])
    df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def _max_rows_per_task(df) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.mark.parametrize(
    "table, query, most",
    [
        ("intraday_quotes", quotes.quote_rolling_features, 20_000),
    ],
)
def test_scan_and_window_task_sizes_are_bounded(session, tmp_path, table, query, most):
    data_dir = _write(session, tmp_path, table, 30)
    assert _max_rows_per_task(read_table(session, data_dir, table)) <= 15_000
    assert _max_rows_per_task(query(session, data_dir)) <= most


def test_config_is_preserved_for_small_inputs_and_lower_limits(session, tmp_path):
    small_dir, large_dir = (
        _write(session, tmp_path / str(n), "series_history", n) for n in (1, 8)
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    original_conf = session.conf.getAll
    read_table(session, small_dir, "series_history")
    assert session.conf.getAll == original_conf
    read_table(session, large_dir, "series_history")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64k"


def test_file_stream_caps_partition_bytes_before_input_size_is_known(session, tmp_path):
    read_file_stream(session, str(tmp_path), "series_history")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(128 * 1024)


def test_build_and_check_scales_partitions_with_history_size(
    session, tmp_path, monkeypatch
):
    partition_counts = []
    original_run_checks = build.report.run_checks

    def spy_run_checks(relations, *args):
        partition_counts.append(relations["series_history"].rdd.getNumPartitions())
        return original_run_checks(relations, *args)

    monkeypatch.setattr(build.report, "run_checks", spy_run_checks)
    for num_files in (30, 1):
        data_dir = _write(
            session, tmp_path / str(num_files), "series_history", num_files
        )
        build.build_and_check(Warehouse.working_copy(session, data_dir))
    large_count, small_count = partition_counts
    assert large_count > 4 and small_count == 1


def test_market_filter_splits_skewed_market_across_tasks(session, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = [
        "if(id % 3 = 0, id div 1200, 0) as market_id",
        *TABLES["series_history"][1:],
    ]
    history_df = session.range(0, 72_000, 1, 30).selectExpr(*columns)
    history_df.write.parquet(f"{tmp_path}/series_history.parquet")
    markets_df = session.range(30).toDF("market_id")
    filtered_df = Warehouse.at(session, str(tmp_path)).rows_of(
        "series_history", markets_df
    )
    assert filtered_df.count() == 48_000 + 30 * 400
    assert _max_rows_per_task(filtered_df) <= 15_000
