"""Exact BM25 search in integer arithmetic, over an inverted index that is sharded by document.

Each task indexes the documents it reads, so no text is shuffled and frequent terms are spread
across all shards. A search shuffles only the compressed posting lists of the query terms, runs
Block-Max MaxScore in each shard, and merges the per-shard top-k results.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    floor,
    lit,
    log,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tidemark.llm import arrays, max_score
from tidemark.llm.frames import select_id_and_text
from tidemark.operators.joins import lookup_join
from tidemark.session import get_task_count
from tidemark.sources.scratch import materialize

_TERM_BYTES = (ascii_letters + digits).encode() + bytes(range(128, 256))
_CASE_FOLD_TABLE = bytes(
    byte if byte in _TERM_BYTES else 0 for byte in range(256)
).lower()

# Real terms are never empty, so the empty term marks the row that lists a shard's documents.
_DOCUMENTS_SENTINEL_TERM = b""

# Per-document overhead added to the text size, so that tiny documents also fill up a shard.
_ROW_BYTES = 64

_POSTING_LISTS_SCHEMA = """shard long, term binary, df long, headers binary, blocks binary,
    doc_ids array<long>, damping array<long>"""


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index.

    `lists` has one row per shard and term. `documents` counts the documents with at least one term.
    """

    lists: DataFrame
    documents: int


def build_index(
    docs_df: DataFrame,
    *,
    k1_tenths: int = 12,
    b_percent: int = 75,
    shard_bytes: int = 1 << 23,
    block_rows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LexicalIndex:
    """Build a full-text inverted index, in shards of about `shard_bytes` of text.

    Both BM25 parameters and all scores are integers. Given `N` documents with `L` terms in total, a
    document of `n` terms has the length normalisation factor `m = 100 - b + b * n * N div L`. A term
    that occurs in it `tf` times has the impact `10^9 * tf div (1000 * tf + k1 * m)`.

    Texts that are null, empty or have no terms are neither indexed nor counted. Every other row is
    a separate document, even if it is a duplicate or has a null id. Other columns are ignored, and
    an empty input produces an empty index.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100 or block_rows < 1:
        raise ValueError(
            "k1 can't be negative, b is a percentage, and a block needs rows"
        )
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    counts_df = texts_df.select("text").mapInArrow(
        _count_terms, "documents long, terms long"
    )
    num_docs, total_terms = (
        counts_df.agg(F.sum("documents"), F.sum("terms")).fillna(0).first()
    )

    def compute_damping(doc_length: int) -> int:
        return k1_tenths * (
            100 - b_percent + b_percent * doc_length * num_docs // total_terms
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard_batches in enumerate(
            _iter_shards(batches, shard_bytes), first_shard_id
        ):
            doc_ids, doc_lengths, vocabulary, postings = _build_inverted_index(
                shard_batches
            )
            if len(doc_ids):
                damping = np.array(
                    [compute_damping(length) for length in doc_lengths.tolist()]
                )
                headers, blocks = max_score.compress(postings, damping, block_rows)
                doc_freqs = np.bincount(postings.lists)
                yield _make_index_batch(
                    shard_id, vocabulary, df=doc_freqs, headers=headers, blocks=blocks
                )
                id_list, damping_list = (
                    arrays.list_array(v, [0, len(v)]) for v in (doc_ids, damping)
                )
                yield _make_index_batch(
                    shard_id,
                    [_DOCUMENTS_SENTINEL_TERM],
                    doc_ids=id_list,
                    damping=damping_list,
                )

    return LexicalIndex(
        materialize(
            texts_df.mapInArrow(index_partition, _POSTING_LISTS_SCHEMA), "lists"
        ),
        num_docs,
    )


def save_index(index: LexicalIndex, path: str) -> None:
    """Write an index to a new directory so that it outlives the Spark application.

    The document count is written last, so a partially written index can't be loaded.
    """
    index.lists.write.parquet(f"{path}/lists")
    single_row_df = index.lists.sparkSession.range(1, numPartitions=1)
    totals_df = single_row_df.select(
        lit(index.documents).cast("long").alias("documents")
    )
    totals_df.write.parquet(f"{path}/totals")


def load_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load an index written by `save_index`. Searching it doesn't require the original texts."""
    num_docs = spark.read.parquet(f"{path}/totals").first().documents
    return LexicalIndex(
        spark.read.schema(_POSTING_LISTS_SCHEMA).parquet(f"{path}/lists"), num_docs
    )


def search(
    index: LexicalIndex,
    queries_df: DataFrame,
    k: int,
    *,
    bundle_terms: int = 1 << 16,
    id_col: str = "query_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each query's top `k` documents: `query_id`, 1-based `rank`, `doc_id`, positive `score`.

    A term with document frequency `df` has the weight `floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`.
    A score is the sum of weight times impact over the query's terms, including repeats. Ties are
    broken by ascending `doc_id`, nulls last. Queries run against each shard in bundles of about
    `bundle_terms` distinct terms, so there is no limit on the number of queries.

    A query whose text is null, empty or has no indexed term returns no rows. Duplicate rows count
    once, and different texts with the same id, which may be null, are merged into one query.
    """
    if k < 1:
        raise ValueError(f"k must be positive, unlike {k}")
    texts_df = select_id_and_text(queries_df, id_col, text_col).distinct()
    query_terms_df = texts_df.mapInArrow(
        _extract_query_terms, "query_id long, term binary, repeats long"
    )
    query_terms_df = query_terms_df.groupBy("query_id", "term").agg(
        F.sum("repeats").alias("repeats")
    )
    query_terms_df = materialize(query_terms_df, "query-terms")
    num_bundles = max(1, math.ceil(query_terms_df.count() / bundle_terms))
    matched_df = index.lists.drop("df").join(
        _group_queries_by_term(index, query_terms_df, num_bundles), "term"
    )

    keys = ["shard", "bundle"]
    by_shard = matched_df.repartition(
        get_task_count(queries_df.sparkSession), *keys
    ).groupBy(*keys)
    schema = "query_id long, doc_id long, score long"
    hits_df = by_shard.applyInArrow(lambda table: _search_shard(table, k), schema)
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked_df = hits_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _group_queries_by_term(
    index: LexicalIndex, query_terms_df: DataFrame, num_bundles: int
) -> DataFrame:
    """For each bundle and term, collect the queries that contain the term and its weight in each."""
    matched_df = index.lists.join(
        query_terms_df.select("term").distinct(), "term", "left_semi"
    )
    idf_ratio = lit(2 * index.documents + 2) / (2 * F.sum("df") + 1)
    weights_df = matched_df.groupBy("term").agg(
        floor(1000 * log(idf_ratio)).alias("weight")
    )
    bundle = pmod(xxhash64("query_id"), lit(num_bundles)).alias("bundle")
    query_weight = struct("query_id", (col("weight") * col("repeats")).alias("weight"))
    weighted_df = lookup_join(query_terms_df, weights_df.filter("weight > 0"), ["term"])
    by_term_df = weighted_df.groupBy(bundle, "term").agg(
        collect_list(query_weight).alias("askers")
    )
    bundles_df = query_terms_df.sparkSession.range(num_bundles, numPartitions=1).toDF(
        "bundle"
    )
    sentinels_df = bundles_df.withColumn("term", lit(_DOCUMENTS_SENTINEL_TERM))
    return materialize(
        by_term_df.unionByName(sentinels_df, allowMissingColumns=True), "askers"
    )


def _term_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the case-folded bytes with delimiters zeroed, term start offsets and terms per text."""
    data, offsets = arrays.flatten_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    is_boundary = np.concatenate([[True], folded == 0])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & (folded > 0))
    return folded, starts, np.diff(starts.searchsorted(offsets))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms of the texts in order, and the number of terms in each text."""
    folded, starts, doc_lengths = _term_spans(texts)
    term_sizes = np.add.reduceat(folded > 0, starts, dtype=np.int32)
    return (
        arrays.binary_array(folded[folded > 0], arrays.lengths_to_offsets(term_sizes)),
        doc_lengths,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_slices(batches):
        doc_lengths = _term_spans(batch["text"])[2]
        yield pa.record_batch(
            {"documents": [np.count_nonzero(doc_lengths)], "terms": [doc_lengths.sum()]}
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        offsets = arrays.flatten_bytes(batch["text"])[1] + _ROW_BYTES * np.arange(
            len(batch) + 1
        )
        for row_slice in arrays.iter_slices(
            offsets, min(shard_bytes, arrays.SLICE_BYTES)
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += offsets[row_slice.stop] - offsets[row_slice.start]
            if buffered_bytes >= shard_bytes:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _build_inverted_index(
    batches: list[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, pa.Array, max_score.Postings]:
    """Return sorted document ids, their lengths, the vocabulary and the postings.

    Texts without any terms are skipped.
    """
    terms, doc_lengths = zip(*(_tokenize(batch["text"]) for batch in batches))
    encoded = pa.concat_arrays(terms).dictionary_encode()
    doc_lengths = np.concatenate(doc_lengths)
    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in batches]).filter(
        doc_lengths > 0
    )
    order = pc.array_sort_indices(doc_ids).to_numpy()
    doc_lengths = doc_lengths[doc_lengths > 0]
    pairs = encoded.indices.to_numpy().astype(np.int64) << 32 | order.argsort().repeat(
        doc_lengths
    )
    pairs, term_freqs = np.unique(pairs, return_counts=True)
    postings = (
        values.astype(np.int32)
        for values in (pairs >> 32, pairs & 0xFFFFFFFF, term_freqs)
    )
    return (
        doc_ids.take(order),
        doc_lengths[order],
        encoded.dictionary,
        max_score.Postings(*postings),
    )


def _make_index_batch(
    shard_id: int, terms: pa.Array | list[bytes], **columns
) -> pa.RecordBatch:
    int_list_type = pa.list_(pa.int64())
    types = {"df": pa.int64(), "headers": pa.binary(), "blocks": pa.binary()}
    types |= {"doc_ids": int_list_type, "damping": int_list_type}
    null_columns = {name: pa.nulls(len(terms), dtype) for name, dtype in types.items()}
    return pa.record_batch(
        {
            "shard": np.full(len(terms), shard_id),
            "term": terms,
            **null_columns,
            **columns,
        }
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_slices(batches):
        query_ids, _, vocabulary, (term_idx, query_idx, term_freqs) = (
            _build_inverted_index([batch])
        )
        columns = (
            query_ids.take(query_idx),
            vocabulary.take(term_idx),
            term_freqs.astype(np.int64),
        )
        yield pa.record_batch(list(columns), names=["query_id", "term", "repeats"])


def _search_shard(table: pa.Table, k: int) -> pa.Table:
    """Return the top `k` documents of one shard for each query in one bundle."""
    is_sentinel = pc.is_valid(table["doc_ids"])
    sentinel_row = table.filter(is_sentinel)
    posting_lists = table.filter(pc.invert(is_sentinel))
    if not len(posting_lists):
        return pa.table(
            dict.fromkeys(["query_id", "doc_id", "score"], np.empty(0, np.int64))
        )
    headers, blocks, term_queries = (
        posting_lists[n].combine_chunks() for n in ("headers", "blocks", "askers")
    )
    shard = max_score.Shard(
        headers, blocks, sentinel_row["damping"][0].values.to_numpy()
    )

    query_ids, weights = term_queries.flatten().flatten()
    encoded_ids = query_ids.dictionary_encode(null_encoding="encode")
    list_ids, weights = (
        term_queries.value_parent_indices().to_numpy(),
        weights.to_numpy(),
    )
    order = np.argsort(encoded_ids.indices.to_numpy(), kind="stable")
    by_query = np.split(
        order, arrays.run_offsets(encoded_ids.indices.to_numpy()[order])[1:-1]
    )
    top_docs, scores = zip(
        *(shard.top(list_ids[idx], weights[idx], k) for idx in by_query)
    )
    query_idx = np.arange(len(by_query)).repeat([len(docs) for docs in top_docs])
    return pa.table(
        {
            "query_id": encoded_ids.dictionary.take(query_idx),
            "doc_id": sentinel_row["doc_ids"][0].values.take(np.concatenate(top_docs)),
            "score": np.concatenate(scores),
        }
    )
