"""Tests for building feature vectors for a subset of a market's rows."""

from tests.comparing import assert_tables_equal
from tidemark.series.features import MART_LEVELS, build_feature_vectors


def test_filtered_rows_use_full_windows_with_single_shuffle(spark, capsys):
    aligned_df = spark.range(0, 300, 1, 2).selectExpr(
        "1L as market_id",
        "date_from_unix_date(int(id)) as obs_date",
        "id >= 290 as is_recent",
        *(f"2 + sin(id * {n}) as {name}" for n, name in enumerate(MART_LEVELS, 1)),
    )
    recent_df = build_feature_vectors(aligned_df, "is_recent")
    recent_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = (
        build_feature_vectors(aligned_df).filter("unix_date(obs_date) >= 290").toArrow()
    )
    assert expected.num_rows == 10
    assert_tables_equal(recent_df, expected)
