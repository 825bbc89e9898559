"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tidemark.functions.columns import ColumnOrName, as_column, named
from tidemark.llm.arrays import SLICE_BYTES, flatten_bytes, iter_slices

# Maximum number of 64-bit words in a bitmap filter, regardless of the number of ids.
_BITMAP_WORDS = 1 << 20


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid column name collisions. Null text becomes empty."""
    text = coalesce(named(text_col).cast("string"), lit(""))
    return docs.select(named(id_col).cast("long").alias("doc_id"), text.alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def apply_text_udf(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of `text` as a scalar Arrow UDF. Null text is treated as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(flatten_bytes(texts)[1], SLICE_BYTES):
                yield func(texts[row_slice].fill_null(""))

    # Mark as nondeterministic so the optimizer doesn't inline the call everywhere its result is used.
    text_udf = arrow_udf(apply, return_type).asNondeterministic()
    return text_udf(as_column(text).cast("string"))


def bounded_sample(df: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` of `total_rows` rows, selected and ordered by content hash.

    Each task pre-filters its rows, even ahead of a `distinct`, so the final sort sees only about
    `max_rows` rows. Identical rows pass or fail the filter together.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(1 << 53))
    fraction = (1.1 * max_rows + 100) / max(total_rows, 1)
    return df.filter(row_hash < fraction * 2.0**53).orderBy(row_hash).limit(max_rows)


def with_bitmap_flag(
    df: DataFrame, key: Column, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true when `key` is in the single column of `ids`, with rare false positives.

    The ids are hashed into a broadcast bitmap of bounded size (a single-hash Bloom filter). Only
    flagged rows need an exact join, so most text is never shuffled. Beyond tens of millions of ids,
    the bitmap saturates and the false positive rate rises, but final results are unaffected.
    """

    def hash_to_word_and_bit(value: Column) -> tuple[Column, Column]:
        position = pmod(xxhash64(value.cast("long")), lit(64 * _BITMAP_WORDS))
        bit = call_function(
            "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
        )
        return shiftright(position, 6), bit

    word_col = unique_column_name(df, "screen_word")
    bits_col = unique_column_name(df, "screen_bits")
    word, bit = hash_to_word_and_bit(col(ids.columns[0]))
    bitmap = ids.groupBy(word.alias(word_col)).agg(bit_or(bit).alias(bits_col))
    word, bit = hash_to_word_and_bit(key)
    is_candidate = (
        coalesce(col(bits_col).bitwiseAND(bit) != 0, lit(False)) & key.isNotNull()
    )
    joined = df.join(broadcast(bitmap), word == col(word_col), "left")
    return joined.withColumn(flag_col, is_candidate).drop(word_col, bits_col)
