"""Tests for versioned tables, landing files and scratch storage."""

import logging
import re
import threading
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.building import at, get_nullable_schema, corrupt_parquet_files
from tests.comparing import assert_rows_equal
from tidemark.schemas import Partition, TableSpec
from tidemark.session import run_concurrently
from tidemark.sources import files, landing, placement, scratch
from tidemark.sources.tables import Table
from tidemark.sources.warehouse import read_table

SPEC = TableSpec("key bigint not null, value double", ("key",))
VALUE_PARTITION = Partition("value", "if(value > 5, 'large', 'small')")
LAYOUTS = {
    "whole": SPEC,
    "by key": SPEC._replace(partition=Partition("key", "key % 2")),
    "by value": SPEC._replace(partition=VALUE_PARTITION),
    "bucketed": SPEC._replace(bucket_key="key", buckets=3),
    "by value and bucket": SPEC._replace(
        partition=VALUE_PARTITION, bucket_key="key", buckets=3
    ),
}


@pytest.fixture
def rows(frame):
    return lambda *pairs: frame("key int, value int", list(pairs))


@pytest.fixture(params=LAYOUTS)
def table(request, spark, frame, tmp_path):
    base_path = str(tmp_path / "base.parquet")
    frame(
        "key bigint, value double", [(1, 1.0), (1, 1.0), (2, None), (3, 3.0)]
    ).write.parquet(base_path)
    return Table(spark, str(tmp_path / "numbers"), LAYOUTS[request.param], base_path)


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "absent"), SPEC)
    for df in (missing_table.read(), missing_table.create().create().read()):
        assert (df.dtypes, df.count()) == ([("key", "bigint"), ("value", "double")], 0)


def test_writes_apply_on_top_of_base_without_modifying_it(spark, table, rows):
    assert_rows_equal(table.append(rows((2, 20))), [(2, 20.0)])
    table.replace(rows((1, 10)), scope=rows((1, 0), (3, 0), (3, 0)))
    table.append(rows((3, 30)))
    snapshot_df = table.read()
    table.replace(rows((1, 11), (1, 12)))
    assert_rows_equal(
        table.read(), [(1, 11.0), (1, 12.0), (2, None), (2, 20.0), (3, 30.0)]
    )
    table.overwrite(rows((9, 9)))
    assert_rows_equal(table.read(), [(9, 9.0)])
    assert_rows_equal(snapshot_df, [(1, 10.0), (2, None), (2, 20.0), (3, 30.0)])
    assert spark.read.parquet(table.base).count() == 4


def test_interrupted_or_failed_write_leaves_table_unchanged(table, rows, stopping):
    with stopping("numbers"):
        table.replace(rows((1, 10)))
    with pytest.raises(Exception, match="Required column key is null"):
        table.overwrite(rows((5, 5), (None, 6)))
    assert table.read().count() == 4
    table.replace(rows((1, 10)))
    assert_rows_equal(table.read(), [(1, 10.0), (2, None), (3, 3.0)])


def test_labeled_writes_are_idempotent(table, rows):
    label = table.next_label("job")
    assert table.next_label("job") == label
    table.append_once(rows((7, 7)), label)
    assert_rows_equal(table.append_once(rows((8, 8)), label), [(7, 7.0)])
    assert table.next_label("job") != label and table.read().count() == 5
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_replace_rewrites_only_affected_partitions(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), LAYOUTS["by key"])
    table.append(rows((1, 1), (2, 2), (3, 3)))
    assert_rows_equal(table.replace(rows((1, 10), (4, 40))), [(1, 10.0), (4, 40.0)])
    version_2_df = spark.read.parquet(f"{table.path}/rows/version=2").drop("part")
    assert_rows_equal(version_2_df, [(1, 10.0), (3, 3.0), (4, 40.0)])
    corrupt_parquet_files(table.path, "rows/version=1/part=1")
    assert_rows_equal(table.read(), [(1, 10.0), (2, 2.0), (3, 3.0), (4, 40.0)])
    assert_rows_equal(table.read(near=rows((7, 0))), [(1, 10.0), (3, 3.0)])
    table.replace(rows(), scope=rows((1, 0), (3, 0)))
    corrupt_parquet_files(table.path, "rows/*/part=1")
    assert_rows_equal(table.read(), [(2, 2.0), (4, 40.0)])


def test_fully_superseded_versions_are_pruned_from_input_files(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), LAYOUTS["by value and bucket"])
    for value in range(4):
        table.replace(rows((1, value)))
    current_df = Table(spark, table.path, table.spec).read()
    assert_rows_equal(current_df, [(1, 3.0)])
    assert not [
        path for path in current_df.inputFiles() if re.search("/version=[23]/", path)
    ]


def test_commit_listing_is_cached_until_another_writer_commits(
    spark, table, rows, monkeypatch
):
    table.append(rows((5, 5)))
    listed_paths = []
    original_names_in = files.names_in
    monkeypatch.setattr(
        files,
        "names_in",
        lambda s, path: listed_paths.append(path) or original_names_in(s, path),
    )
    table.append_once(rows((6, 6)), table.next_label("job"))
    assert table.read().count() == 6 and f"{table.path}/commits" not in listed_paths
    Table(spark, table.path, table.spec, table.base).append(rows((7, 7)))
    table.append(rows((8, 8)))
    assert table.read().count() == 8


def test_writes_are_logged(table, rows, caplog):
    with caplog.at_level(logging.INFO, "tidemark"):
        table.append(rows((5, 5), (6, 6)))
    assert caplog.messages == [f"{table.path}: write 1, append of 2 rows"]


@pytest.mark.parametrize("file_format", landing.FORMAT_OPTIONS)
def test_special_characters_round_trip_through_landing_files(
    spark, frame, tmp_path, file_format
):
    # Synthetic malformed values like those caused by a provider's error pages and locales.
    texts = [
        " 1 ",
        "3,14",
        '"',
        'a""b',
        "x\ny",
        "x\r\ny",
        "\r",
        "\\",
        '\\"',
        "#1",
        "null",
        "−é",
    ]
    records = [
        ("#id", at(1.000001), " d ", text)
        for text in [*texts, "long " * 4000, " 1 ", None]
    ]
    dirs_by_format = {file_format: str(tmp_path)}
    assert landing.read_landed(spark, dirs_by_format).isEmpty()
    input_df = frame(get_nullable_schema("landed_observations"), records)
    landing.write_landed(input_df, dirs_by_format[file_format], file_format)
    landed_df = landing.read_landed(spark, dirs_by_format).drop("file")
    assert_rows_equal(landed_df, [(*record, None, file_format) for record in records])


def test_reads_external_csv_and_preserves_corrupt_records(spark, tmp_path):
    header = "series_id,pulled_at,date_text,value_text"
    (tmp_path / "a.csv").write_text(
        f"{header}\r\nid,2024-07-01 00:00:00,2024-06-28,4.5\r\n"
    )
    landed_df = landing.read_landed(spark, {"csv": str(tmp_path)})
    assert_rows_equal(
        landed_df.drop("file"), [("id", at(0), "2024-06-28", "4.5", None, "csv")]
    )
    (tmp_path / "b.csv").write_text(f"{header}\nid,yesterday,2024-06-28,4.5\n")
    records = landing.read_landed(spark, {"csv": str(tmp_path)}).collect()
    corrupt_records = [
        (row.file[-5:], row.broken_record.strip())
        for row in records
        if row.broken_record
    ]
    assert corrupt_records == [("b.csv", "id,yesterday,2024-06-28,4.5")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landing.read_landed(spark, {"csv": str(tmp_path / "mistyped")})
    with pytest.raises(ValueError, match="file_format"):
        landing.read_landed(spark, {"xml": str(tmp_path)})


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.short_lived(spark):
        scoped_file = scratch.materialize(outer_df, "passing").inputFiles()[0]
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert scratch.materialize(outer_df, "later").count() == 3


def test_concurrent_steps_inherit_caller_context_and_all_complete(spark):
    def capture_context(name: str) -> tuple[str, str]:
        spark.sparkContext.setLocalProperty("step", name)
        start_barrier.wait(30)
        return (
            spark.sparkContext.getLocalProperty("step"),
            scratch.new_scratch_path(spark, "x")[:-12],
        )

    start_barrier = threading.Barrier(2)
    completed = []
    with scratch.short_lived(spark):
        scratch_prefix = scratch.new_scratch_path(spark, "x")[:-12]
        results = run_concurrently(
            spark, lambda: capture_context("a"), lambda: capture_context("b")
        )
    assert results == [("a", scratch_prefix), ("b", scratch_prefix)]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_rows_per_file_limit_applies_to_highly_compressible_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(placement, "ROWS_PER_FILE", 400)
    df = spark.range(0, 1000, 1, 1).selectExpr("1 as key", "1.0 as value")
    Table(spark, str(tmp_path), LAYOUTS["bucketed"]).append(df)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_counts) == [200, 400, 400]
