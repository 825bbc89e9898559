"""Approximate nearest neighbours by inner product, over balanced posting lists (Chen et al., 2021).

Vectors of each dimension are recursively partitioned by balanced clustering until every cell fits
in one task. Within a cell, each vector is assigned to the posting list of its nearest centroid, and
vectors near a boundary are replicated to several lists. Queries are routed down the same hierarchy.
At each level, a query searches a centroid graph and follows the centroids within a given ratio of
the nearest distance.

The ratios are tuned against a brute-force search of sampled queries, so how well the data clusters
affects only the cost, not the recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tidemark.llm import arrays, cells, vectors
from tidemark.llm import posting_lists as lists
from tidemark.llm.cells import to_bytes
from tidemark.llm.frames import bounded_sample
from tidemark.operators.joins import lookup_join
from tidemark.operators.ranking import top_n_per_key
from tidemark.session import get_task_count, run_concurrently
from tidemark.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Number of vectors sampled per child cell. Each child has a target size of half a shard.
_SAMPLES_PER_CHILD = 128

# When sizing shards, each row counts as at least this many values, even if its vector is shorter.
_MIN_VECTOR_LENGTH = 32

# Number of queries routed per copy of a graph. Kept small because each one needs a graph search.
_ROUTING_BATCH_SIZE = 512

_ID_SORT_KEYS = [("vec_id", "ascending"), ("draw", "ascending")]
_POSTING_COLUMNS = ["vec_id", "draw", "copies", "vector", "lists"]
_ROUTES_SCHEMA = """lists array<long>, sizes array<long>, distances array<double>,
    nearest double, nearest_full double"""


@dataclass(frozen=True)
class PostingIndex:
    """A sharded posting-list index of vectors.

    `rows` holds each distinct `vector` with its smallest `vec_id`, its `shard` and its `lists`.
    `twins` holds every id (`twin_id`) of each duplicated vector. `levels` holds the centroid graphs
    that route queries to the leaf cells. `shards` holds each shard's posting-list centroid graph as
    `model`, with its `cell` and its number of `postings`.
    """

    rows: DataFrame
    twins: DataFrame
    levels: list[DataFrame]
    shards: DataFrame
    shard_values: int


@dataclass(frozen=True)
class SearchTuning:
    """Distance ratios for cells and lists, with the measured recall and fraction of postings read.

    The defaults give an exhaustive search.
    """

    cell_ratio: float = math.inf
    list_ratio: float = math.inf
    recall: float = 1.0
    share_read: float = 1.0


def build_index(
    embeddings: DataFrame,
    *,
    list_rows: int = 128,
    replicas: int = 4,
    boundary_ratio: float = 1.1,
    shard_values: int = 1 << 21,
    sample_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PostingIndex:
    """Index all valid rows, in shards of at most about `shard_values` vector elements.

    Each split is fitted on at most about `sample_rows` vectors, and a cell that can't be split is
    hash-partitioned into several shards. A shard has one posting list per `list_rows` rows, so list
    length is independent of table size. A vector is assigned to up to `replicas` of its shard's
    lists, those within `boundary_ratio` of its nearest centroid distance.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite value. Duplicate vectors are indexed and sampled once. Extra columns are ignored.
    """
    hashes = {"draw": xxhash64("vector"), "check": xxhash64("length", "vector")}
    valid_vectors = _select_valid_vectors(embeddings, id_col, vector_col).withColumns(
        hashes
    )
    distinct_vectors = cells.deduplicate_vectors(valid_vectors)
    all_ids = valid_vectors.selectExpr(*hashes, "vec_id as twin_id")
    duplicates = lookup_join(
        all_ids,
        distinct_vectors.filter("copies > 1").select(*hashes, "vec_id"),
        list(hashes),
    )

    max_rows = ceil(shard_values / greatest("length", lit(_MIN_VECTOR_LENGTH)))
    sample_size = least(
        lit(sample_rows), 2 * _SAMPLES_PER_CHILD * col("rows") / max_rows
    )
    fit_fn = partial(_fit_split, shard_values=shard_values)
    leaves, levels = cells.divide(
        distinct_vectors.drop("check"),
        max_rows,
        sample_size,
        fit_fn,
        _assign_nearest_child,
    )

    salt = pmod("draw", coalesce(ceil(col("overflow") / max_rows), lit(1)))
    shard = cells.child_cell(salt).alias("shard")
    sharded = leaves.select(
        "vec_id", "draw", "copies", "vector", "length", "cell", shard
    )
    by_shard = sharded.repartition(
        get_task_count(sharded.sparkSession), "shard"
    ).groupBy("shard")
    postings = by_shard.applyInArrow(
        lambda table: _assign_posting_lists(table, list_rows, replicas, boundary_ratio),
        f"{sharded.schema.toDDL()}, lists array<long>, model binary, postings long",
    )
    postings = materialize(postings, "postings")
    shards = postings.filter("postings is not null")[
        "shard", "cell", "length", "model", "postings"
    ]
    duplicates, shards = run_concurrently(
        embeddings.sparkSession,
        partial(materialize, duplicates.drop("check").distinct(), "twins"),
        partial(materialize, shards, "shards"),
    )
    rows = postings.drop("cell", "model", "postings")
    return PostingIndex(rows, duplicates, levels, shards, shard_values)


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    *,
    tuning: SearchTuning | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (starting at 1), `vec_id` and `score`. The score is the inner product
    in double precision, and ties are broken by the smaller `vec_id`. A query never matches its own
    id, and returns all other rows if there are fewer than `k`. If `tuning` is omitted, `tune`
    computes it; pass `SearchTuning()` for an exact search. Each task holds one shard and at most
    about the same volume of query vectors, so hot shards are replicated.

    A query only matches vectors of the same dimension. Queries that `build_index` would skip return
    no rows, as does any search of an empty index. Duplicate rows count once, and different queries
    with the same id share one result list.
    """
    if k < 1:
        raise ValueError(f"k must be positive, unlike {k}")
    tuning = tuning or tune(index, queries, k, id_col=id_col, vector_col=vector_col)
    routes = _route_queries(
        index, _select_valid_vectors(queries, id_col, vector_col).distinct(), k, tuning
    )
    total_values = F.sum(greatest("length", lit(_MIN_VECTOR_LENGTH)))
    partition_counts = routes.groupBy("shard").agg(
        ceil(total_values / index.shard_values).alias("parts")
    )
    partition_counts = materialize(partition_counts, "wanted-shards")
    salted_queries = lookup_join(routes, partition_counts, ["shard"]).selectExpr(
        "shard", "pmod(draw, parts) as part", "vec_id", "vector", "lists"
    )
    postings = lookup_join(index.rows, partition_counts, ["shard"]).selectExpr(
        "shard", "explode(sequence(0, parts - 1)) as part", *_POSTING_COLUMNS
    )
    num_tasks = get_task_count(queries.sparkSession)
    keys = ["shard", "part"]
    left, right = (
        df.repartition(num_tasks, *keys).groupBy(*keys)
        for df in (salted_queries, postings)
    )
    schema = "query_id long, vec_id long, draw long, score double"
    # A duplicated vector's first id may be the query's own, so keep one extra vector and id.
    matches = left.cogroup(right).applyInArrow(lambda q, p: _scan(q, p, k + 1), schema)
    duplicates = top_n_per_key(index.twins, ["vec_id", "draw"], [col("twin_id")], k + 1)
    expanded = lookup_join(
        matches, duplicates["vec_id", "draw", "twin_id"], ["vec_id", "draw"], "left"
    )
    resolved = expanded.selectExpr(
        "query_id", "coalesce(twin_id, vec_id) as vec_id", "score"
    )
    return _rank_matches(resolved.filter("vec_id != query_id"), k)


def tune(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    sample_queries: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> SearchTuning:
    """Estimate the smallest ratios that reach `recall` on a sample of up to `sample_queries` queries.

    Logs a warning if those ratios read most of the index, or if no ratios reach the target and the
    search falls back to a full scan.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must lie between 0 and 1, unlike {recall}")
    valid_queries = _select_valid_vectors(queries, id_col, vector_col)
    if not (num_queries := valid_queries.agg(approx_count_distinct("draw")).first()[0]):
        return SearchTuning()
    sample = materialize(
        bounded_sample(valid_queries.distinct(), num_queries, sample_queries), "queries"
    )
    ground_truth, routes = run_concurrently(
        valid_queries.sparkSession,
        lambda: materialize(
            _brute_force_search(index, sample.toArrow(), k), "neighbours"
        ),
        lambda: _route_queries(index, sample, k, SearchTuning()),
    )
    cell_ratios, list_ratios, total_postings = _compute_required_ratios(
        ground_truth, routes
    )
    # Graph search can miss a centroid within range, so validate each candidate with real routing.
    for quantile in np.linspace(recall, 1, 4) if len(cell_ratios) else []:
        cell_ratio = np.quantile(cell_ratios, 1 - (1 - quantile) / 3, method="higher")
        reachable_ratios = np.where(cell_ratios <= cell_ratio, list_ratios, np.inf)
        list_ratio = np.quantile(reachable_ratios, quantile, method="higher")
        ratios = float(cell_ratio) * (1 + 1e-9), float(list_ratio) * (1 + 1e-9)
        hits, _, postings_read = _compute_required_ratios(
            ground_truth, _route_queries(index, sample, k, SearchTuning(*ratios))
        )
        if len(hits) >= recall * len(cell_ratios):
            tuning = SearchTuning(
                *ratios, len(hits) / len(cell_ratios), postings_read / total_postings
            )
            _log.log(
                logging.WARNING if 2 * postings_read > total_postings else logging.INFO,
                "Using %s",
                tuning,
            )
            return tuning
    _log.warning(
        "No distance ratios were found to reach a recall of %g; reading all lists",
        recall,
    )
    return SearchTuning()


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    valid_vectors = vectors.select_id_and_vector(rows, id_col, vector_col).filter(
        vectors.is_valid_embedding()
    )
    return valid_vectors.selectExpr(
        "*",
        "size(vector) as length",
        "xxhash64(vec_id, vector) as draw",
        "bigint(size(vector)) as cell",
    )


def _lift_points(points: np.ndarray) -> tuple[np.ndarray, float]:
    radius = float(vectors.normalize_with_norms(points)[1].max())
    return lists.lift_to_sphere(points, radius), radius


def _build_graph_model(centroids: np.ndarray, assignments: np.ndarray) -> cells.Model:
    sizes = np.bincount(assignments, minlength=len(centroids))
    return vars(
        lists.CentroidGraph(centroids, lists.build_graph_edges(centroids), sizes)
    )


def _fit_split(sample: np.ndarray, rows: int, shard_values: int) -> cells.Model | None:
    """Fit the centroid graph of a cell's children. Return None if one would get nearly all rows."""
    points, radius = _lift_points(sample)
    target_children = math.ceil(
        2 * rows * max(sample.shape[1], _MIN_VECTOR_LENGTH) / shard_values
    )
    num_children = min(target_children, max(2, len(points) // 64), len(points))
    centroids = vectors.balanced_centroids(points, num_children)
    graph = _build_graph_model(centroids, lists.nearest(points, centroids, 1)[0][:, 0])
    return (
        graph | {"radius": radius}
        if graph["list_sizes"].max() < 0.9 * len(points)
        else None
    )


def _assign_nearest_child(points: np.ndarray, split: cells.Model) -> pa.Array:
    child_ids, _ = lists.nearest(
        lists.lift_to_sphere(points, float(split["radius"])), split["centroids"], 1
    )
    return arrays.list_array(child_ids[:, 0], np.arange(len(points) + 1))


def _assign_posting_lists(
    shard: pa.Table, list_rows: int, replicas: int, boundary_ratio: float
) -> pa.Table:
    """Assign a shard's rows to posting lists. The first row also stores the centroid graph."""
    shard = shard.sort_by(_ID_SORT_KEYS)
    points, _ = _lift_points(vectors.to_matrix(shard["vector"]))
    centroids = vectors.balanced_centroids(points, math.ceil(len(points) / list_rows))
    list_ids, distances = lists.nearest(points, centroids, replicas)
    in_range = distances <= boundary_ratio * distances[:, :1]
    null_padding = [None] * (len(shard) - 1)
    new_columns = {
        "lists": arrays.list_array(
            list_ids[in_range], arrays.lengths_to_offsets(in_range.sum(axis=1))
        ),
        "model": pa.array(
            [to_bytes(_build_graph_model(centroids, list_ids[in_range])), *null_padding]
        ),
        "postings": pa.array([int(in_range.sum()), *null_padding]),
    }
    return pa.table(dict(zip(shard.column_names, shard.columns)) | new_columns)


def _route_queries(
    index: PostingIndex, queries: DataFrame, k: int, tuning: SearchTuning
) -> DataFrame:
    """Return one row per query and `shard` to probe, with the `lists` to read and their `sizes`.

    `cell_ratio` is the minimum ratio needed to reach the shard, and `list_ratios` the minimum for
    each list. List ratios are relative to the query's nearest list across all shards.
    """
    queries = queries.withColumn("cell_ratio", lit(1.0))
    columns = queries.columns
    for graphs in index.levels:
        steps = _search_centroid_graphs(
            queries, graphs, tuning.cell_ratio, k
        ).withColumn("step", explode(arrays_zip("lists", "distances")))
        ratio = greatest("cell_ratio", col("step.distances") / col("nearest"))
        child = cells.child_cell(col("step.lists"))
        child_routes = steps.withColumns({"cell": child, "cell_ratio": ratio})
        queries = lookup_join(
            queries, graphs.select("cell"), ["cell"], "left_anti"
        ).union(child_routes[columns])

    shard_queries = queries.join(index.shards["cell", "shard"], "cell").withColumn(
        "cell", col("shard")
    )
    graphs = index.shards.selectExpr("shard as cell", "model")
    candidates = _search_centroid_graphs(
        shard_queries[columns], graphs, tuning.list_ratio, k
    )
    min_aggs = [F.min(name).alias(name) for name in ("nearest", "nearest_full")]
    min_distances = materialize(
        candidates.groupBy("draw").agg(*min_aggs), "nearest-lists"
    )
    candidates = lookup_join(
        candidates.drop("nearest", "nearest_full"), min_distances, ["draw"]
    )
    max_distance = greatest(col("nearest") * tuning.list_ratio, "nearest_full")
    lists_in_range = F.filter(
        arrays_zip("lists", "sizes", "distances"), lambda x: x.distances <= max_distance
    )
    return (
        candidates.withColumn("near", lists_in_range)
        .filter("size(near) > 0")
        .selectExpr(
            *columns,
            "cell as shard",
            "near.lists",
            "near.sizes",
            "transform(near.distances, distance -> distance / nearest) as list_ratios",
        )
    )


def _search_centroid_graphs(
    queries: DataFrame, graphs: DataFrame, ratio: float, k: int
) -> DataFrame:
    """Add the centroids selected for each query from its cell's graph.

    `nearest_full` is the distance to the nearest centroid with more than `k` rows.
    """

    def select_centroids(points: np.ndarray, model: cells.Model) -> list[pa.Array]:
        graph = lists.CentroidGraph(
            model["centroids"], model["edges"], model["list_sizes"]
        )
        list_ids, distances = zip(
            *(
                graph.lists_for(point, ratio, k)
                for point in lists.lift_to_sphere(points, 0)
            )
        )
        offsets = arrays.lengths_to_offsets([len(ids) for ids in list_ids])
        list_ids, distances = np.concatenate(list_ids), np.concatenate(distances)
        sizes = graph.list_sizes[list_ids]
        full_distances = np.where(sizes > k, distances, np.inf)
        min_distances = [
            pa.array(np.minimum.reduceat(values, offsets[:-1]))
            for values in (distances, full_distances)
        ]
        return [
            *(
                arrays.list_array(values, offsets)
                for values in (list_ids, sizes, distances)
            ),
            *min_distances,
        ]

    query_counts = queries.groupBy("cell", "length").agg(count("*").alias("rows"))
    return cells.apply_cell_models(
        queries,
        query_counts,
        graphs,
        select_centroids,
        _ROUTES_SCHEMA,
        _ROUTING_BATCH_SIZE,
    )


def _compute_required_ratios(
    ground_truth: DataFrame, routes: DataFrame
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the cell and list ratios of each true neighbour reached, and the total postings read."""
    neighbour_lists = ground_truth.selectExpr(
        "query_id as draw", "shard", "lists as homes"
    )
    matching_ratios_sql = (
        "filter(list_ratios, (ratio, place) -> array_contains(homes, lists[place]))"
    )
    joined = routes.join(neighbour_lists, ["draw", "shard"])
    required_ratios = joined.selectExpr(
        "cell_ratio", f"array_min({matching_ratios_sql}) as list_ratio"
    )
    postings_sum = F.sum(expr("aggregate(sizes, 0L, (total, size) -> total + size)"))
    ratios, (postings_read,) = run_concurrently(
        ground_truth.sparkSession,
        required_ratios.dropna().toArrow,
        routes.agg(postings_sum).first,
    )
    return ratios[0].to_numpy(), ratios[1].to_numpy(), postings_read


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query, deduplicating those found in several lists.

    Spark also applies the top-`k` limit before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", *matches.columns[1:]).distinct()


def _brute_force_search(index: PostingIndex, sample: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours of a small query sample, keyed by `draw`, with their posting lists."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in np.intersect1d(batch["length"], sample["length"]):
                queries, rows = (
                    t.filter(np.equal(t["length"], length)) for t in (sample, batch)
                )
                query_idx, point_idx, scores = lists.find_top_k_matches(
                    *map(lists.Vectors.of, (queries, rows)), k
                )
                neighbour_columns = {
                    name: rows[name].take(point_idx)
                    for name in ("vec_id", "shard", "lists")
                }
                match_columns = {
                    "query_id": queries["draw"].to_numpy()[query_idx],
                    "score": scores,
                }
                yield pa.record_batch(match_columns | neighbour_columns)

    schema = "query_id long, score double, vec_id long, shard long, lists array<long>"
    return _rank_matches(index.rows.mapInArrow(scan_batches, schema), k)


def _scan(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Score a shard's posting lists against the queries that probe them, keeping the top `k` per query.

    Each query's current `k`-th best score is a lower bound that prunes most later rows before ranking.
    """
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    postings = postings.sort_by(_ID_SORT_KEYS)
    queries_by_list = _group_rows_by_list(queries)
    postings_by_list = _group_rows_by_list(postings)
    if list_ids := queries_by_list.keys() & postings_by_list.keys():
        query_vectors = lists.Vectors.of(queries)
        points = lists.Vectors.of(postings)
    min_scores = np.full(len(queries), -np.inf)
    for iteration, list_id in enumerate(list_ids, 1):
        query_rows = queries_by_list[list_id]
        posting_rows = postings_by_list[list_id]
        operands = query_vectors.take(query_rows), points.take(posting_rows)
        query_idx, point_idx, scores = lists.find_top_k_matches(
            *operands, k, min_scores[query_rows]
        )
        matches.append((query_rows[query_idx], posting_rows[point_idx], scores))
        num_pending = sum(len(scores) for *_, scores in matches[1:])
        if iteration.bit_count() == 1 or num_pending > vectors.MAX_PRODUCTS_PER_BLOCK:
            matches = [_merged(matches, k)]
            counts = np.bincount(matches[0][0], minlength=len(min_scores))
            min_scores[counts == k] = matches[0][2][counts.cumsum()[counts == k] - 1]
    query_idx, posting_idx, scores = _merged(matches, k)
    neighbour_columns = {
        name: postings[name].take(posting_idx) for name in ("vec_id", "draw")
    }
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            **neighbour_columns,
            "score": scores,
        }
    )


def _group_rows_by_list(rows: pa.Table) -> dict[int, np.ndarray]:
    row_lists = rows["lists"].combine_chunks()
    list_ids = row_lists.flatten().to_numpy()
    row_idx = row_lists.value_parent_indices().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    unique_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(row_idx[order], starts[1:])))


def _merged(matches: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    query_ids, ids, scores = map(np.concatenate, zip(*matches))
    top_idx = lists.top_k_indices(query_ids, scores, ids, k)
    return query_ids[top_idx], ids[top_idx], scores[top_idx]
