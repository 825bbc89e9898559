"""Tests for nearest-neighbour search and embedding deduplication, compared with brute force."""

import logging
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.building import read_rows
from tests.comparing import assert_rows_equal
from tests.llm import corpus
from tidemark.llm import cells, neighbours, queries, vectors
from tidemark.llm.embedding_duplicates import embedding_components, estimate_link_recall
from tidemark.sources.scratch import materialize

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
]
HIGHER_DIM_VECTOR = [1.0, 1.0, 0.0]


def make_clustered_vectors(
    count: int, num_clusters: int, noise: float, dimensions: int = 12
) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = vectors.l2_normalize(rng.normal(size=(num_clusters, dimensions)))
    return centroids[rng.integers(num_clusters, size=count)] + rng.normal(
        0, noise, (count, dimensions)
    )


def recall(results_df, points: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting that each query has `k` correctly scored and ranked results."""
    results_pdf = results_df.orderBy("query_id", "rank").toPandas()
    hits = 0
    assert results_pdf.query_id.unique().tolist() == list(query_ids)
    for query_id, group in results_pdf.groupby("query_id"):
        scores = (points * points[query_id]).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]
        assert group["rank"].tolist() == list(range(1, k + 1)) and query_id not in set(
            group.vec_id
        )
        assert list(zip(-group.score, group.vec_id)) == sorted(
            {(-scores[i], i) for i in group.vec_id}
        )
        hits += len(set(top_k) & set(group.vec_id))
    return hits / len(results_pdf)


def test_recall_on_sample_embeddings(spark, given_data):
    rows = sorted(read_rows(given_data, "embeddings"), key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in rows])
    results_df = queries.nearest_neighbours(spark, given_data)
    assert recall(results_df, points, range(0, len(rows), 20), 20) > 0.95


def test_skewed_clusters_with_varying_norms_are_sharded_and_pruned(frame):
    points = make_clustered_vectors(3000, 40, 0.08) * np.random.default_rng(0).uniform(
        0.7, 1.5, (3000, 1)
    )
    points[::3] = points[0]
    embeddings_df = frame(EMBEDDINGS_SCHEMA, list(enumerate(points.tolist())))
    index = neighbours.build_index(
        embeddings_df, list_rows=32, shard_values=32 * 300, sample_rows=1500
    )
    assert (
        index.rows.count() == 2001 < index.shards.groupBy().sum("postings").first()[0]
    )
    assert index.twins.count() == 1000
    assert index.rows.groupBy("shard").count().groupBy().max("count").first()[0] < 350
    queries_df = embeddings_df.where("vec_id % 10 = 0")
    tuning = neighbours.tune(index, queries_df, 10, sample_queries=100)
    results_df = neighbours.search(index, queries_df, 10, tuning=tuning)
    assert recall(results_df, points, range(0, 3000, 10), 10) > 0.93
    assert (
        neighbours.tune(
            index, queries_df.where("vec_id % 3 > 0"), 10, recall=0.95
        ).share_read
        < 0.25
    )


def test_scan_fraction_decreases_as_clustered_data_grows(frame):
    scan_fractions = []
    for count in (3000, 30_000):
        points = vectors.l2_normalize(
            make_clustered_vectors(count, count // 100, 0.06, 24)
        )
        embeddings_df = frame(EMBEDDINGS_SCHEMA, list(enumerate(points.tolist())))
        index = neighbours.build_index(
            embeddings_df, list_rows=32, shard_values=32 * 2000, sample_rows=512
        )
        tuning = neighbours.tune(index, embeddings_df.where("vec_id % 50 = 0"), 10)
        results_df = neighbours.search(
            index, embeddings_df.where("vec_id % 50 = 0"), 10, tuning=tuning
        )
        assert recall(results_df, points, range(0, count, 50), 10) > 0.9
        scan_fractions.append(tuning.share_read)
    assert len(index.levels) > 1 and scan_fractions[1] < scan_fractions[0] / 2


def test_tuning_warns_when_pruning_is_ineffective(frame, caplog):
    points = np.random.default_rng(0).normal(size=(600, 200))
    embeddings_df = frame(EMBEDDINGS_SCHEMA, list(enumerate(points.tolist())))
    with caplog.at_level(logging.WARNING, "tidemark"):
        neighbours.tune(
            neighbours.build_index(embeddings_df, list_rows=32), embeddings_df, 20
        )
        assert (
            neighbours.tune(
                neighbours.build_index(embeddings_df.limit(0)), embeddings_df, 20
            ).share_read
            == 1
        )
    assert (
        "share_read=0." in caplog.messages[0]
        and "reading all lists" in caplog.messages[1]
    )


def test_search_handles_edge_case_rows(frame):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    embeddings_df = frame(
        EMBEDDINGS_SCHEMA,
        [
            *valid_rows,
            (None, [9.0, 9.0]),
            *enumerate([*INVALID_VECTORS, HIGHER_DIM_VECTOR], 10),
        ],
    )
    embeddings_df = corpus.with_conflicting_columns(embeddings_df).selectExpr(
        "*", "0 as vector", "0 as lists"
    )
    index = neighbours.build_index(embeddings_df)
    results_df = neighbours.search(
        index, embeddings_df.where("vec_id = 1 or vec_id > 4 or vec_id is null"), 20
    )
    assert_rows_equal(results_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])
    assert_rows_equal(
        neighbours.search(
            neighbours.build_index(embeddings_df.limit(0)), embeddings_df, 5
        ),
        [],
    )
    single_row_df = embeddings_df.where("vec_id = 1")
    assert_rows_equal(
        neighbours.search(neighbours.build_index(single_row_df), single_row_df, 5), []
    )


@pytest.mark.parametrize("shard_values", [1 << 21, 32 * 20], ids=["whole", "in shards"])
def test_mixed_dimensions_are_indexed_and_support_exact_search(frame, shard_values):
    vectors_by_dim = [
        make_clustered_vectors(200, 5, 0.3, 4),
        make_clustered_vectors(70, 5, 0.3, 3),
        make_clustered_vectors(50, 5, 0.3, 6),
    ]
    points = [
        point
        for group in [*vectors_by_dim, make_clustered_vectors(3, 1, 0.3, 80)]
        for point in group
    ]
    points[201] = points[202]
    rows = [(i, point.tolist()) for i, point in enumerate(points)]
    embeddings_df = frame(
        EMBEDDINGS_SCHEMA,
        [*rows, *rows[190:220], *enumerate([*INVALID_VECTORS, [1.0, 2.0]], 400)],
    )
    expected = []
    for i, query in list(enumerate(points))[200:]:
        same_dim_ids = [
            j for j, point in enumerate(points) if j != i and len(point) == len(query)
        ]
        top_k = sorted(
            (-float((query * points[j]).cumsum()[-1]), j) for j in same_dim_ids
        )[:5]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(top_k, 1)]

    index = neighbours.build_index(
        embeddings_df, list_rows=8, shard_values=shard_values
    )
    assert index.rows.where("size(lists) > 0").count() == len(points)
    exact_results = neighbours.search(
        index, embeddings_df, 5, tuning=neighbours.SearchTuning()
    ).collect()
    assert (
        sorted(tuple(row) for row in exact_results if row.query_id >= 200) == expected
    )
    assert len(exact_results) == 200 * 5 + len(expected)
    approx_results = (
        neighbours.search(index, embeddings_df.where("vec_id >= 200"), 5)
        .drop("rank")
        .collect()
    )
    hits = set(map(tuple, approx_results)) & {
        (i, j, score) for i, _, j, score in expected
    }
    assert len(approx_results) == len(expected) and len(hits) >= 0.97 * len(expected)


def test_unsplittable_cell_is_distributed_across_shards(frame):
    points = np.column_stack([np.ones(200), np.arange(200) * 1e-30])
    embeddings_df = frame(EMBEDDINGS_SCHEMA, list(enumerate(points.tolist())))
    index = neighbours.build_index(embeddings_df, shard_values=32 * 50)
    assert (
        index.shards.count() == 4
        and index.shards.select("cell").distinct().count() == 1
    )
    results_df = neighbours.search(index, embeddings_df.where("vec_id % 50 = 0"), 3)
    assert recall(results_df, points, range(0, 200, 50), 3) == 1


def test_search_deduplicates_rows_repeated_beyond_sample_size(frame):
    embeddings_df = frame(
        EMBEDDINGS_SCHEMA, [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [-1.0, 1.0])] * 5000
    )
    index = neighbours.build_index(embeddings_df, sample_rows=8)
    tuning = neighbours.tune(
        index, embeddings_df.where("vec_id = 1"), 5, sample_queries=1
    )
    results_df = neighbours.search(
        index, embeddings_df.where("vec_id = 1"), 5, tuning=tuning
    )
    assert_rows_equal(results_df, [(1, 1, 2, 2.0), (1, 2, 3, -1.0)])


def test_duplicate_rows_do_not_skew_training_sample(frame):
    embeddings_df = frame(
        EMBEDDINGS_SCHEMA,
        list(enumerate(make_clustered_vectors(400, 400, 0.01).tolist())) * 50,
    )
    (shard,) = neighbours.build_index(
        embeddings_df, list_rows=40, replicas=1
    ).shards.collect()
    graph = cells.from_bytes(shard.model)
    assert len(np.unique(graph["centroids"], axis=0)) == 10
    assert graph["list_sizes"].sum() == 400 and graph["list_sizes"].max() < 80


def test_bisection_produces_balanced_inverted_lists():
    points = vectors.l2_normalize(make_clustered_vectors(4000, 3, 0.3))
    sizes = np.bincount(
        (points @ vectors.balanced_centroids(points, 20).T).argmax(axis=1)
    )
    assert len(sizes) == 20 and sizes.max() < 1.6 * sizes.mean()


@pytest.mark.parametrize("block_rows", [1024, 25], ids=["whole", "in tiles"])
def test_each_edge_is_counted_once_across_cells_and_tiles(frame, block_rows):
    arc = np.zeros((30, 12))
    arc[:, 0], arc[:, 1] = np.cos(0.18 * np.arange(30)), np.sin(0.18 * np.arange(30))
    points = np.vstack(
        [
            make_clustered_vectors(500, 6, 0.055),
            make_clustered_vectors(120, 1, 0.001),
            arc * 1e150,
        ]
    )
    points[1:200:4] = points[1]
    labels = np.where(np.arange(len(points)) < 620, np.arange(len(points)) % 3 // 2, 0)
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    roots = corpus.reference_connected_components(
        range(len(points)), zip(*map(list, np.nonzero(adjacency)))
    )

    rows = list(zip(range(len(points)), points.tolist(), labels.tolist()))
    embeddings_df = frame(f"{EMBEDDINGS_SCHEMA}, label int", rows)
    size_options = {"cell_rows": 20, "sample_rows": 80, "block_rows": block_rows}
    components_df = embedding_components(
        embeddings_df, label_col="label", visits=math.inf, **size_options
    )
    assert_rows_equal(
        components_df,
        [(i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()],
    )
    assert estimate_link_recall(embeddings_df, components_df, label_col="label") == 1


def test_few_cell_visits_give_high_edge_recall_in_high_dimensions(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_divide = cells.divide
    partitionings = []
    points = vectors.l2_normalize(rng.normal(size=(8000, 768)))
    # Inject 1,000 near-duplicates, with cosine similarities starting just below the threshold.
    cosines = np.linspace(0.978, 0.99, 1000)[:, None]
    points[:1000] = cosines * points[-1000:] + np.sqrt(1 - cosines**2) * points[:1000]
    points_f32 = points.astype(np.float32)
    normalized = vectors.l2_normalize(points_f32.astype(float))
    duplicate_ids = np.flatnonzero(
        (normalized[:1000] * normalized[-1000:]).sum(axis=1) >= 0.98
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(8000), "embedding": list(points_f32)})
    )

    monkeypatch.setattr(
        cells,
        "divide",
        lambda *args: partitionings.append(original_divide(*args)) or partitionings[0],
    )
    components_df = embedding_components(materialize(embeddings_df, "embeddings"))
    assert 8000 < partitionings[0].leaves.count() < 1.8 * 8000
    edges = {
        (row.component_id, row.vec_id)
        for row in components_df.where("not kept").collect()
    }
    assert edges <= {(n, n + 7000) for n in duplicate_ids} and len(edges) > 0.93 * len(
        duplicate_ids
    )
    assert estimate_link_recall(embeddings_df, components_df, probes=8000) == len(
        edges
    ) / len(duplicate_ids)


def test_deduplication_handles_edge_case_rows(frame):
    id_label_pairs = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
        (4, None),
        (5, None),
        (None, "a"),
    ]
    rows = [(vec_id, [1.0, 1.0], label) for vec_id, label in id_label_pairs] + [
        (6, [3.0, 3.1], "a")
    ]
    rows += [
        (vec_id, vector, "a") for vec_id, vector in enumerate(INVALID_VECTORS * 2, 10)
    ]
    rows += [(30, HIGHER_DIM_VECTOR, "a"), (31, HIGHER_DIM_VECTOR, "a")]
    embeddings_df = corpus.with_conflicting_columns(
        frame(f"{EMBEDDINGS_SCHEMA}, kind string", rows)
    )
    duplicates = [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (6, 3, 1, False)]
    duplicates += [(30, 1, 30, True), (31, 1, 30, False)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [3, 4, 5, None, *range(10, 22)]
    ]
    assert_rows_equal(
        embedding_components(embeddings_df, label_col="kind"), duplicates + singletons
    )
    assert_rows_equal(embedding_components(embeddings_df.limit(0)), [])


def test_sample_embeddings_have_no_near_duplicates(spark, given_data):
    rows = read_rows(given_data, "embeddings")
    expected = [(row["vec_id"], 0, row["vec_id"], True) for row in rows]
    assert_rows_equal(queries.near_duplicate_embeddings(spark, given_data), expected)
