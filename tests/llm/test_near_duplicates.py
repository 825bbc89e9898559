"""Test MinHash near-deduplication and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.building import read_rows
from tests.comparing import assert_rows_equal
from tests.llm import corpus
from tidemark.llm import minhash, near_duplicates, queries
from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import keep_one_of_each, near_duplicate_components


def brute_force_components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
        return {" ".join(words[start : start + shingle_size]) for start in starts}

    def is_near_duplicate(a: set, b: set) -> bool:
        overlap = len(a & b) if 0 < 4 * len(a) <= 5 * len(b) <= 7 * len(a) else 0
        return overlap > 0 and 5 * overlap >= 4 * (len(a) + len(b) - overlap)

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_near_duplicate(shingles[a], shingles[b])
    ]
    roots = corpus.reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def mutate_words(words: list[str], n_changes: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(words)), n_changes)
    return " ".join(
        f"new{rng.randrange(3)}" if i in positions else w for i, w in enumerate(words)
    )


@pytest.mark.parametrize("shared", [0, 400, 800, 1000])
def test_similarity_estimate_corrects_for_hash_collisions(shared):
    rng, estimates = np.random.default_rng(shared), []
    for _ in range(50):
        items = rng.integers(0, 2**64, 1000, np.uint64)
        offset = (1000 - shared) // 2
        packed = minhash.pack_signatures(
            minhash.compute_minhashes([items[offset:], items[: 1000 - offset]])
        )
        estimates.append(minhash.estimate_similarity(packed[:1], packed[1:]))
    assert packed[0].nbytes == minhash.SKETCH_BYTES == 64
    assert abs(np.mean(estimates) - shared / 1000) < 0.02 and np.std(estimates) < 0.055


def test_connected_components_on_chains_stars_and_self_loops(frame):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 130)),
        (7000, 7000),
        (1, None),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    valid_edges = [edge for edge in edges if None not in edge]
    roots = corpus.reference_connected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    components_df = connected_components(frame("a long, b long", edges + edges))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("block_bytes", [2 << 20, 40_000], ids=["whole", "in blocks"])
def test_large_clusters_near_similarity_threshold(frame, block_bytes):
    rng = random.Random(1)
    base_words = corpus.words(100, 1)
    word_stream = corpus.words(400, 2)
    texts = [
        mutate_words(base_words, rng.choice([0, 1, 2, 3, 3, 4, 6]), rng)
        for _ in range(150)
    ]
    texts += [mutate_words(word_stream[:60], 2, rng) for _ in range(60)]
    texts += [
        " ".join(word_stream[start : start + 100]) for start in range(100, 300, 10)
    ]
    # Sharing 4 of 5 shingles is exactly at the Jaccard threshold; sharing 3 of 4 is below it.
    texts += ["a b c d e f g", "A  b\tC d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [
        "x y",
        "X\ny",
        "x y z",
        "É",
        "é",
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    docs = corpus.with_conflicting_columns(frame(corpus.DOCUMENTS_SCHEMA, rows))
    components_df = near_duplicate_components(docs, words=4, block_bytes=block_bytes)
    assert_rows_equal(components_df.drop("n_rows"), brute_force_components(rows, 4))


def test_long_chain_is_compared_by_bucket_without_missing_edges(frame, monkeypatch):
    captured_groups = []
    original_fn = near_duplicates.comparison_groups
    monkeypatch.setattr(
        near_duplicates,
        "comparison_groups",
        lambda *args: captured_groups.append(original_fn(*args)) or captured_groups[0],
    )
    # Each text has Jaccard similarity 0.81 with the previous one, except every 40th, at 0.78.
    word_stream = corpus.words(4200, 3)
    starts = [10 * n + 2 * (n // 40) for n in range(400)]
    rows = [
        (n, " ".join(word_stream[start : start + 100]))
        for n, start in enumerate(starts)
    ]
    components_df = near_duplicate_components(
        frame(corpus.DOCUMENTS_SCHEMA, rows), words=4, block_bytes=30_000
    )
    assert_rows_equal(
        components_df["doc_id", "component_id"], [(n, n - n % 40) for n in range(400)]
    )
    assert (
        captured_groups[0].groupBy("group").count().agg({"count": "max"}).first()[0]
        <= 10
    )


def test_cluster_and_bucket_strategies_produce_same_components(frame, monkeypatch):
    word_stream = corpus.words(900, 4)
    original_fn = near_duplicates.comparison_groups
    rows = [
        (n, " ".join(word_stream[10 * n + 2 * (n // 20) :][:100])) for n in range(60)
    ]
    row_counts = []
    # The row weight selects each cluster's comparison strategy. Patch it only for that call so
    # that it affects nothing else.
    for row_weight in (0, 1 << 30):

        def patched_comparison_groups(*args):
            with monkeypatch.context() as patch:
                patch.setattr(near_duplicates, "_ROW_WEIGHT", row_weight)
                groups_df = original_fn(*args)
            row_counts.append(groups_df.count())
            return groups_df

        monkeypatch.setattr(
            near_duplicates, "comparison_groups", patched_comparison_groups
        )
        components_df = near_duplicate_components(
            frame(corpus.DOCUMENTS_SCHEMA, rows), words=4
        )
        assert_rows_equal(components_df.drop("n_rows"), brute_force_components(rows, 4))
    assert row_counts[0] == len(rows) < row_counts[1]


def test_empty_input_has_no_components(frame):
    docs = frame(corpus.DOCUMENTS_SCHEMA, [])
    components_df = near_duplicate_components(docs)
    assert components_df.isEmpty() and keep_one_of_each(docs, components_df).isEmpty()


def test_handles_duplicate_and_null_ids(frame):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "c d"),
        (3, "a b"),
        (3, "c d"),
        (4, None),
        (4, None),
    ]
    docs = corpus.with_conflicting_columns(
        frame(corpus.DOCUMENTS_SCHEMA, [*rows, (5, ""), (None, "a b")])
    )
    components_df = near_duplicate_components(docs)
    connected_rows = [(1, 1, 1, True, 2), (2, 1, 1, False, 1), (3, 1, 1, False, 2)]
    assert_rows_equal(
        components_df, [*connected_rows, (4, 0, 4, True, 2), (5, 0, 5, True, 1)]
    )
    deduplicated_df = keep_one_of_each(docs, components_df)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df["doc_id", "text"],
        [(1, "a b"), (4, None), (5, ""), (None, "a b")],
    )


def test_sample_documents_match_brute_force(spark, given_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(given_data, "documents")]
    assert_rows_equal(
        queries.near_duplicate_documents(spark, given_data),
        brute_force_components(rows, 4),
    )
