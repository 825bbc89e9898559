"""Tests for the general-purpose DataFrame operators."""

import operator
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from tests.comparing import assert_rows_equal
from tidemark.operators import profiling, ranking, reshape, spines, unions


@pytest.fixture
def shirts(frame):
    rows = [
        ("S", "red", 2),
        ("S", "red", 3),
        ("S", "l'or", 5),
        ("M", "red", 7),
        ("M", None, None),
    ]
    return frame("size string, colour string, price int", rows)


@pytest.fixture(scope="module")
def shard_schemas(spark):
    tables = {
        "east.Events_1": 1,
        "east.events_old": 2,
        "east.eventsx": 3,
        "west.events_1": 4,
    }
    for name, value in tables.items():
        spark.sql(f"create schema if not exists shards_{name.split('.')[0]}")
        spark.range(value, value + 1).write.saveAsTable(f"shards_{name}")
    spark.range(1).createOrReplaceTempView("events_view")


def test_deduplicate_keeps_whole_rows_with_nulls(frame):
    df = frame(
        "id int, version int, note string", [(1, 1, "a"), (1, 2, None), (None, 1, "b")]
    )
    deduplicated_df = ranking.deduplicate(df.union(df), ["id"], [desc("version")])
    assert_rows_equal(deduplicated_df, [(1, 2, None), (None, 1, "b")])


def test_star_select_and_blank_to_null_handle_special_column_names(frame):
    df = frame("`a.b` string, `C d` string, n int", [("", "", 1), (" ", None, 2)])
    assert reshape.star_select(df, ["c D", "absent"], "x_", "_y").columns == [
        "x_a.b_y",
        "x_n_y",
    ]
    assert reshape.blank_to_null(df).collect() == [(None, None, 1), (" ", None, 2)]
    assert reshape.blank_to_null(df, ["c d", "n"]).collect() == [
        ("", None, 1),
        (" ", None, 2),
    ]


def test_unpivot_casts_and_keeps_nulls(frame):
    df = frame("id int, gone int, flag boolean, note string", [(1, 0, True, None)])
    long_df = reshape.unpivot(df, keep=["ID"], remove=["Gone"])
    assert_rows_equal(long_df, [(1, "flag", "true"), (1, "note", None)])


def test_build_pivot_columns(shirts):
    count_cols = reshape.build_pivot_columns("colour", ["red", "l'or"], prefix="n_")
    price_threshold_cols = reshape.build_pivot_columns(
        "price", [2], count_distinct, operator.ge, col("colour"), None
    )
    wide_df = reshape.group_by_leading(shirts, 1).agg(
        *count_cols, *price_threshold_cols
    )
    assert wide_df.columns == ["size", "n_red", "n_l'or", "2"]
    assert_rows_equal(wide_df, [("S", 2, 1, 2), ("M", 1, 0, 1)])
    sanitized_cols = reshape.build_pivot_columns(
        "colour", ["l'or", "2 Tone-Red"], safe_names=True
    )
    assert shirts.agg(*sanitized_cols).columns == ["lor", "_2_tone_red"]
    with pytest.raises(ValueError, match="from 1 to 3"):
        reshape.group_by_leading(shirts, 4)


def test_union_uses_first_column_type_and_casing_unless_overridden(frame):
    tables = {
        "one": frame("id int, Lucky string", [(1, "pi"), (0, "filtered")]),
        "two": frame("colour string, lucky int, ID bigint", [("red", 7, 2)]),
    }
    union_df = unions.union_relations(
        tables, column_types={"ID": "double"}, where="id > 0"
    )
    assert union_df.columns == ["source_relation", "id", "Lucky", "colour"]
    assert_rows_equal(union_df, [("one", 1.0, "pi", None), ("two", 2.0, "7", "red")])
    assert unions.union_relations(tables, ["COLOUR"], source_column=None).columns == [
        "colour"
    ]
    with pytest.raises(ValueError, match="not both"):
        unions.union_relations(tables, include=["id"], exclude=["colour"])
    with pytest.raises(ValueError, match="No column"):
        unions.union_relations(tables, include=["absent"])


def test_finds_tables_by_pattern_and_prefix(spark, shard_schemas):
    union_df = unions.union_by_pattern(spark, "SHARDS\\_%ST", "EVENTS%", exclude="%OLD")
    assert_rows_equal(union_df, [("events_1", 1), ("eventsx", 3), ("events_1", 4)])
    table_names = unions.find_tables_by_prefix(spark, "shards_east", "events_")
    assert table_names == ["shards_east.events_1", "shards_east.events_old"]
    with pytest.raises(ValueError, match="no tables"):
        unions.union_by_pattern(spark, "shards_east", "absent%")


def test_get_column_values(spark, shirts):
    def rank_colours(table=shirts, **options):
        return profiling.get_column_values(spark, table, "colour", **options)

    assert_rows_equal(
        rank_colours(default=["x"]), [("red", 3, 1), ("l'or", 1, 2), (None, 1, 3)]
    )
    assert_rows_equal(rank_colours(where="price > 4", max_records=1), [("l'or", 1, 1)])
    cheapest_df = rank_colours(
        where="size = 'S'", measure=F.min("price"), descending=False, max_records=9
    )
    assert_rows_equal(cheapest_df, [("red", 2, 1), ("l'or", 5, 2)])
    for table in ("no_such_table", shirts.limit(0)):
        assert_rows_equal(
            rank_colours(table, default=["z", "a"]), [("z", None, 1), ("a", None, 2)]
        )
    assert rank_colours(shirts.limit(0)).isEmpty()
    with pytest.raises(AnalysisException):
        rank_colours("no_such_table")


def test_generate_series(spark):
    assert_rows_equal(spines.generate_series(spark, 3), [(1,), (2,), (3,)])
    with pytest.raises(ValueError, match="positive"):
        spines.generate_series(spark, 0)


def test_repeat_rows_in_chunks(frame):
    df = frame("times int", [(7,), (3,), (0,), (-1,), (None,)])
    repeated_df = spines.repeat_rows(df, ["times"], col("times"), "copy", chunk_rows=3)
    assert_rows_equal(
        repeated_df, [(times, copy) for times in (7, 3) for copy in range(times)]
    )


def test_date_spine_is_anchored_at_start_and_excludes_end(spark):
    months_df = spines.date_spine(spark, "month", date(2024, 1, 31), date(2024, 4, 1))
    assert months_df.columns == ["date_month"]
    assert_rows_equal(
        months_df, [(date(2024, 1, 31),), (date(2024, 2, 29),), (date(2024, 3, 31),)]
    )
    hours_df = spines.date_spine(
        spark, "hour", date(2024, 1, 1), datetime(2024, 1, 1, 2, 30)
    )
    assert_rows_equal(
        hours_df, [(datetime(2024, 1, 1, 0),), (datetime(2024, 1, 1, 1),)]
    )
    assert spines.date_spine(spark, "day", date(2024, 1, 2), date(2024, 1, 1)).isEmpty()
