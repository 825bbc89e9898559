"""Per-document token counts for flat, unindexed token files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tidemark.llm import blobs
from tidemark.llm.arrays import list_array
from tidemark.session import get_task_count
from tidemark.sources.files import get_qualified_uri
from tidemark.sources.scratch import materialize

_BLOCK_SCHEMA = "path string, first long, file_ids long, separators array<int>"


def count_document_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    *,
    id_bytes: int = 2,
    block_ids: int = 1 << 22,
) -> DataFrame:
    """Count the tokens per document in a directory of little-endian token files.

    Each token ID is `id_bytes` wide. Returns one row per document with `path`, `document`
    (zero-based index within the file), `start` (token offset within the file), `n_tokens`
    (including `end_id`) and `terminated`.

    Tasks search blocks of `block_ids` tokens for `end_id`, so large files are read in parallel. A
    prefix scan over per-block summaries then gives each block the number of preceding documents and
    the end offset of the last one, which may be many blocks earlier.

    An `end_id` directly after another is an empty document with one token. Tokens after a file's
    last `end_id` form a document with `terminated` set to false, and the bytes of a truncated ID
    are ignored. Duplicate documents each get a row. Empty files and directories produce no rows.
    """
    if id_bytes not in (1, 2, 4, 8) or not 0 <= end_id < 256**id_bytes:
        raise ValueError(f"{end_id} is no id of {id_bytes} bytes")
    blobs.require_arrow_filesystem(get_qualified_uri(spark, folder))

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                num_ids = min(block_ids, block["file_ids"] - block["first"])
                with blobs.open_random_access(block["path"]) as file:
                    content = file.read_at(
                        num_ids * id_bytes, block["first"] * id_bytes
                    )
                positions = np.flatnonzero(
                    np.frombuffer(content, f"<u{id_bytes}") == end_id
                )
                separators = list_array(
                    positions.astype(np.int32), np.array([0, len(positions)])
                )
                yield batch.slice(index, 1).append_column("separators", separators)

    listing_df = spark.read.format("binaryFile").load(folder)
    files_df = listing_df.selectExpr(
        "path", f"length div {id_bytes} as file_ids"
    ).filter("file_ids > 0")
    block_starts = sequence(lit(0), col("file_ids") - 1, lit(block_ids))
    blocks_df = files_df.select(
        "path", explode(block_starts).alias("first"), "file_ids"
    )
    repartitioned_df = blocks_df.repartition(get_task_count(spark), "path", "first")
    return _blocks_to_documents(
        materialize(
            repartitioned_df.mapInArrow(find_separators, _BLOCK_SCHEMA), "separators"
        ),
        block_ids,
    )


def _blocks_to_documents(blocks_df: DataFrame, block_ids: int) -> DataFrame:
    """Convert separator positions, relative to each block's `first` offset, into document rows."""
    separators = col("separators")
    last_end = col("first") + try_element_at(separators, lit(-1)) + 1
    summaries_df = blocks_df.select(
        "path", "first", size(separators).alias("ends"), last_end.alias("last_end")
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = summaries_df.select(
        "path",
        "first",
        coalesce(F.sum("ends").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(0)).alias("open_since"),
    )

    def make_span(start, end, terminated: bool):
        return struct(
            start.alias("start"), end.alias("end"), lit(terminated).alias("closed")
        )

    def make_terminated_span(separator, index):
        start = coalesce(col("first") + get(separators, index - 1) + 1, "open_since")
        return make_span(start, col("first") + separator + 1, True)

    spans = transform(separators, make_terminated_span)
    trailing_span = make_span(coalesce(last_end, "open_since"), col("file_ids"), False)
    is_last_block = col("first") + block_ids >= col("file_ids")
    documents_df = blocks_df.join(prefix_df, ["path", "first"]).select(
        "path",
        "documents_before",
        posexplode(
            when(is_last_block, array_append(spans, trailing_span)).otherwise(spans)
        ),
    )
    return documents_df.filter("col.end > col.start").selectExpr(
        "path",
        "documents_before + pos as document",
        "col.start as start",
        "col.end - col.start as n_tokens",
        "col.closed as terminated",
    )
