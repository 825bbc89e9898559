"""Test BM25 search with MaxScore pruning against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm import corpus
from tidemark.llm import lexical_search, max_score, queries
from tidemark.sources.scratch import short_lived

QUERIES_SCHEMA = "query_id long, text string"


def terms(text: str | None) -> list[bytes]:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in tokens]


def brute_force_search(
    docs: list[tuple], query_rows: list[tuple], k: int, k1: int = 12, b: int = 75
) -> list:
    doc_tfs = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(t for _, tf in doc_tfs for t in tf)

    def score_term(term: bytes, tf: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freq[term] + 1))
        )
        length_norm = 100 - b + b * tf.total() * len(doc_tfs) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    rows = []
    for query_id, text in query_rows:
        query_tf = Counter(terms(text))
        scored = [
            (sum(query_tf[t] * score_term(t, tf) for t in query_tf & tf), doc_id)
            for doc_id, tf in doc_tfs
        ]
        scored.sort(key=lambda pair: (-pair[0], pair[1] is None, pair[1]))
        rows += [
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(scored[:k], 1)
            if score
        ]
    return rows


def make_zipf_texts(count: int, max_words: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = corpus.words(400, 0)
    weights = [1 / (rank + 1) for rank in range(len(words))]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]
    return list(zip(rng.sample(range(10 * count), count), texts))


def test_shard_skips_most_blocks_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    counts = rng.poisson(np.geomspace(3, 0.002, 40)[:, None], (40, 40_000))
    counts[0, 7], counts[39, 39_999] = 2**31 - 1, 20_000
    length_norms = rng.integers(600, 3000, 40_000)
    postings = max_score.Postings(*np.nonzero(counts), counts[counts > 0])
    shard = max_score.Shard(
        *max_score.compress(postings, length_norms, 16), length_norms
    )
    weights = (1000 * np.log(40_001 / (counts > 0).sum(axis=1))).astype(np.int64)
    total_blocks = 0
    for k in [1, 10, 30] * 5:
        term_ids = rng.choice(40, 8, replace=False)
        scores = weights[term_ids] @ max_score.compute_impacts(
            counts[term_ids], length_norms
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        np.testing.assert_equal(
            shard.top(term_ids, weights[term_ids], k), (top_k, scores[top_k])
        )
        total_blocks += np.isin(shard.owners, term_ids).sum()
    assert shard.decompressed < total_blocks / 4


@pytest.mark.parametrize(
    "shard_bytes, block_rows, bundle_terms",
    [(1 << 23, 64, 1 << 16), (30_000, 3, 100)],
    ids=["whole", "in parts"],
)
def test_ranking_with_one_third_duplicate_texts(
    frame, shard_bytes, block_rows, bundle_terms
):
    docs = make_zipf_texts(3000, 60, 1)
    query_rows = make_zipf_texts(40, 12, 2)
    docs[::3] = [(doc_id, query_rows[0][1]) for doc_id, _ in docs[::3]]
    docs_df = frame(corpus.DOCUMENTS_SCHEMA, docs).coalesce(2)
    index = lexical_search.build_index(
        docs_df, shard_bytes=shard_bytes, block_rows=block_rows
    )
    result_df = lexical_search.search(
        index, frame(QUERIES_SCHEMA, query_rows), 7, bundle_terms=bundle_terms
    )
    assert_rows_equal(result_df, brute_force_search(docs, query_rows, 7))


def test_handles_edge_case_rows(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = corpus.make_edge_case_documents()
    query_rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (None, "NO no id")]
    query_rows += [(50, "unknown"), (51, "É οδος X2Y")]
    docs_df = corpus.with_conflicting_columns(
        frame(corpus.DOCUMENTS_SCHEMA, docs)
    ).selectExpr("*", "0 as term")
    index = lexical_search.build_index(docs_df, k1_tenths=9, b_percent=100)
    multi_row_query = [(60, "something"), (60, "else else")]
    queries_df = corpus.with_conflicting_columns(
        frame(QUERIES_SCHEMA, query_rows * 2 + multi_row_query)
    )
    expected = brute_force_search(
        docs, [*query_rows, (60, "something else else")], 20, 9, 100
    )
    assert_rows_equal(lexical_search.search(index, queries_df, 20), expected)
    assert_rows_equal(lexical_search.search(index, queries_df.limit(0), 20), [])
    assert_rows_equal(
        lexical_search.search(
            lexical_search.build_index(docs_df.limit(0)), queries_df, 20
        ),
        [],
    )


def test_term_in_every_document_has_zero_weight(frame):
    index = lexical_search.build_index(
        frame(corpus.DOCUMENTS_SCHEMA, [(n, "the") for n in range(600)])
    )
    assert_rows_equal(
        lexical_search.search(index, frame(QUERIES_SCHEMA, [(1, "the")]), 5), []
    )


def test_benchmark_query_matches_reference_sql(spark, given_data):
    expected = run_sql(queries.BENCHMARK_MATCHES_SQL, given_data)
    assert_tables_equal(queries.benchmark_matches(spark, given_data), expected)


@pytest.mark.parametrize("count", [0, 200])
def test_saved_index_loads_after_scratch_cleanup(spark, frame, tmp_path, count):
    docs = make_zipf_texts(count, 60, 3)
    query_rows = make_zipf_texts(10, 12, 4)
    with short_lived(spark):
        original_index = lexical_search.build_index(
            frame(corpus.DOCUMENTS_SCHEMA, docs)
        )
        lexical_search.save_index(original_index, str(tmp_path))
    index = lexical_search.load_index(spark, str(tmp_path))
    assert_rows_equal(
        lexical_search.search(index, frame(QUERIES_SCHEMA, query_rows), 5),
        brute_force_search(docs, query_rows, 5),
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        lexical_search.save_index(index, str(tmp_path))
