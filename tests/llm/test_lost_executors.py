"""Test that corpus results are unchanged when shuffle outputs are lost during or after a query."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_tables_equal
from tidemark.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_documents,
        queries.nearest_neighbours,
        queries.stored_token_ids,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.benchmark_matches,
        queries.page_texts,
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, given_data, lose_executor, monkeypatch, query
):
    expected = query(spark, given_data).toArrow()
    original_write = DataFrameWriter.parquet

    def write_then_lose_executor(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        lose_executor()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executor)
    result_df = query(spark, given_data)
    assert_tables_equal(result_df, expected)
    lose_executor()
    assert_tables_equal(result_df, expected)
