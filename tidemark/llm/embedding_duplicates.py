"""Near-duplicate embedding detection using spherical k-means cells and blocked cosine similarity.

Comparing only within cells would miss pairs that straddle a boundary, so each vector is also
assigned to the cells whose boundaries lie within a margin. The distances of two linked vectors to
the boundary between them sum to at most the maximum link distance, so a margin of half that
distance finds every pair. In high dimensions most boundaries are that close, but links are rarely
perpendicular to them, so a much smaller margin is enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tidemark.functions.columns import named
from tidemark.llm import arrays, cells, vectors
from tidemark.llm.components import connected_components
from tidemark.llm.frames import bounded_sample
from tidemark.llm.linking import build_spanning_forest, assign_tiles
from tidemark.operators.joins import lookup_join
from tidemark.session import get_task_count
from tidemark.sources.scratch import materialize

# A cell is split once it exceeds this multiple of its target size.
_SLACK = 4

_SAMPLES_PER_CELL = 24

# The fraction of a cell's sampled links that a split may cut, plus a count allowed for noise.
_CUT_SHARE, _CUT_BY_CHANCE = 0.02, 3


def embedding_components(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    label_col: str | None = None,
    visits: float = 0.6,
    cell_rows: int = 256,
    sample_rows: int = 16_384,
    block_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row, with `vec_id`, `n_links`, `component_id` and `kept`. Two rows are
    linked if their double-precision cosine similarity is at least `threshold` and their
    `label_col` values, if given, are equal and non-null. `component_id` is the smallest id in the
    component, and that row is marked `kept`.

    Each label is partitioned into cells of about `cell_rows` vectors, using centroids fitted on at
    most about `sample_rows` vectors at a time. At each split, a vector is assigned to `visits`
    additional cells on average, or more if the sampled links require it. Links can therefore be
    missed: measure this with `estimate_link_recall`, or set `visits=math.inf` for exact results.
    Identical vectors are compared once, and a cell that can't be split is compared exhaustively in
    tiles of `block_rows` by `block_rows`.

    Vectors that are null, empty, zero or contain a null or non-finite value have no links. Rows
    with a null id also have no links and are kept with a null component. Only vectors of equal
    length are compared. Duplicate rows link to each other, and rows with the same id share a
    component. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or visits < 0:
        raise ValueError("A cosine lies between -1 and 1, and visits can't be negative")
    rows = _with_digests(embeddings, label_col, id_col, vector_col)
    valid_rows = rows.filter("digest is not null").selectExpr(
        "*",
        "size(vector) as length",
        "xxhash64(label, vector) as draw",
        "xxhash64(label) as cell",
    )
    distinct = cells.deduplicate_vectors(valid_rows)
    sample_size = least(lit(sample_rows), _SAMPLES_PER_CELL * col("rows") / cell_rows)
    fit = partial(_fit_split, threshold=threshold, visits=visits, cell_rows=cell_rows)
    leaves = cells.divide(
        distinct, lit(_SLACK * cell_rows), sample_size, fit, _assign_child_cells
    ).leaves
    links = _compare_in_cells(leaves, threshold, block_rows)

    digests = materialize(rows["vec_id", "digest"], "digests")
    exact_matches = (
        digests.dropna().groupBy("digest").agg(F.min("vec_id"), count("*") - 1)
    )
    link_counts = (
        links["digest", "node", "n_links"]
        .union(exact_matches)
        .groupBy("digest", "node")
    )
    link_counts = link_counts.agg(F.sum("n_links").alias("n_links"))
    with_counts = materialize(
        lookup_join(digests, link_counts, ["digest"], "left"), "counted"
    )
    roots = connected_components(
        links["node", "root"].union(with_counts["vec_id", "node"])
    )
    return (
        with_counts.drop("node")
        .join(roots, col("vec_id") == col("node"), "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) as n_links",
            "coalesce(root, vec_id) as component_id",
            "root is null as kept",
        )
    )


def estimate_link_recall(
    embeddings: DataFrame,
    components: DataFrame,
    *,
    threshold: float = 0.98,
    label_col: str | None = None,
    probes: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Estimate the link recall of `embedding_components` on a sample of at most `probes` rows.

    The rows are sampled by hash and compared with all others by brute force in a single scan. Ids
    must be unique. Returns 1 if the sampled rows have no links.
    """
    rows = _with_digests(embeddings, label_col, id_col, vector_col).filter(
        "digest is not null"
    )
    rows = rows.select("vec_id", "vector", xxhash64("label").alias("label"))
    sample = bounded_sample(rows, rows.count(), probes).toArrow()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in np.intersect1d(batch["label"], sample["label"]):
                sides = (
                    t["vector"].filter(np.equal(t["label"], label))
                    for t in (sample, batch)
                )
                left, right = (
                    vectors.l2_normalize(vectors.to_matrix(side)) for side in sides
                )
                blocks = vectors.iter_row_blocks(len(left), len(right))
                counts = [
                    np.count_nonzero(left[block] @ right.T >= threshold)
                    for block in blocks
                ]
                yield pa.record_batch({"links": counts})

    (num_matches,) = (
        rows.mapInArrow(count_links, "links long").agg(F.sum("links")).fillna(0).first()
    )
    probe_rows = components.filter(col("vec_id").isin(sample["vec_id"].to_pylist()))
    expected_links = num_matches - len(sample)
    return (
        probe_rows.agg(F.sum("n_links")).first()[0] / expected_links
        if expected_links > 0
        else 1.0
    )


def _with_digests(
    embeddings: DataFrame, label_col: str | None, id_col: str, vector_col: str
) -> DataFrame:
    """Select `vec_id`, `vector`, `label` and a `digest` of the last two (null for invalid rows)."""
    label = named(label_col) if label_col else lit(0)
    rows = vectors.select_id_and_vector(
        embeddings, id_col, vector_col, label.alias("label")
    )
    rows = rows.withColumn(
        "label", struct("label", array_size("vector").alias("length"))
    )
    is_valid = vectors.is_valid_embedding() & col("label.label").isNotNull()
    hashes = [
        xxhash64(lit(half), "label", "vector").alias(half)
        for half in ("upper", "lower")
    ]
    return rows.withColumn("digest", when(is_valid, struct(*hashes)))


def _fit_split(
    sample: np.ndarray, rows: int, threshold: float, visits: float, cell_rows: int
) -> cells.Model | None:
    """Fit centroids and a boundary margin (`reach`). Return None if they save few comparisons.

    A third of the sample is held out, because centroids are biased towards their training points.
    """
    points = vectors.l2_normalize(sample)
    holdout, train = np.split(points, [len(points) // 3])
    if (num_clusters := min(math.ceil(rows / cell_rows), len(train) // 12)) < 2:
        return None
    centroids = vectors.spherical_kmeans(train, num_clusters)
    # Drop near-duplicate centroids: a boundary between them would split a group of near-duplicates.
    centroids = centroids[
        ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
    ]
    distances = _boundary_distances(points, centroids)

    # The epsilon allows for rounding error.
    margin = math.sqrt(2 - 2 * threshold) / 2 + 1e-7
    if 1 + visits < len(centroids):
        budget_margin = np.quantile(
            distances[: len(holdout)], (1 + visits) / len(centroids)
        )
        margin = min(
            margin,
            max(budget_margin, _estimate_boundary_margin(points, distances, threshold)),
        )
    cell_fractions = (distances[: len(holdout)] <= margin).mean(axis=0)
    return (
        {"centroids": centroids, "reach": margin}
        if (cell_fractions**2).sum() < 0.9
        else None
    )


def _estimate_boundary_margin(
    points: np.ndarray, distances: np.ndarray, threshold: float
) -> float:
    """Estimate the margin that preserves nearly all links, based on each point's first link."""
    margins, weights = [], []
    for block in vectors.iter_row_blocks(len(points), len(points)):
        is_similar = np.triu(points[block] @ points.T >= threshold, block.start + 1)
        margins.append(
            np.maximum(distances[block], distances[is_similar.argmax(axis=1)]).min(
                axis=1
            )
        )
        weights.append(is_similar.sum(axis=1))
    margins = np.concatenate(margins)
    weights = np.concatenate(weights)
    min_recall = 1 - _CUT_SHARE - _CUT_BY_CHANCE / max(weights.sum(), 1)
    return (
        np.quantile(margins, min_recall, method="inverted_cdf", weights=weights)
        if min_recall > 0
        else 0.0
    )


def _boundary_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each unit vector's distance to the boundary between its cell and every other cell."""
    similarity = points @ centroids.T
    centroid_dists = np.sqrt(
        np.maximum(2 - 2 * centroids[similarity.argmax(axis=1)] @ centroids.T, 1e-12)
    )
    return (similarity.max(axis=1, keepdims=True) - similarity) / centroid_dists


def _assign_child_cells(points: np.ndarray, split: cells.Model) -> pa.Array:
    assigned = (
        _boundary_distances(vectors.l2_normalize(points), split["centroids"])
        <= split["reach"]
    )
    return arrays.list_array(
        np.nonzero(assigned)[1], arrays.lengths_to_offsets(assigned.sum(axis=1))
    )


def _compare_in_cells(
    leaves: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the link count and local component `root` of each linked vector in each tile."""
    keys = ["label", "cell", "low", "high"]
    members = leaves.withColumn("weight", lit(1))
    single_tile_cols = dict.fromkeys(["block", "low", "high"], lit(0).cast("long"))
    overflow_tiles = assign_tiles(
        members.filter("overflow is not null"), keys[:2], lit(True), block_rows
    )
    tiles = (
        members.filter("overflow is null")
        .withColumns(single_tile_cols)
        .unionByName(overflow_tiles)
    )
    tiles = tiles.select(
        *keys, "block", "vec_id", "digest", "copies", "skipped", "vector"
    )
    by_tile = tiles.repartition(get_task_count(leaves.sparkSession), *keys).groupBy(
        *keys
    )
    schema = (
        "digest struct<upper: long, lower: long>, node long, root long, n_links long"
    )
    return materialize(
        by_tile.applyInArrow(lambda t: _link_tile(t, threshold), schema), "links"
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("vec_id")
    block_ids = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(block_ids == tile[name][0].as_py()) for name in ("low", "high")
    )
    points = vectors.l2_normalize(vectors.to_matrix(tile["vector"]))
    is_similar = np.zeros((len(tile), len(tile)), bool)
    is_similar[np.ix_(low, high)] = (points[low] @ points[high].T >= threshold) & (
        low[:, None] != high
    )
    is_similar |= is_similar.T
    rows = np.flatnonzero(is_similar.any(axis=1))
    tile = tile.take(rows)

    # Count a pair that shares several cells only in the first of them.
    skipped = tile["skipped"].combine_chunks()
    earlier_cells, cell_indices = np.unique(skipped.flatten(), return_inverse=True)
    membership = np.zeros((len(rows), len(earlier_cells)), np.float32)
    membership[skipped.value_parent_indices().to_numpy(), cell_indices] = 1
    adjacency = is_similar[np.ix_(rows, rows)] & (membership @ membership.T == 0)
    roots = build_spanning_forest(
        np.zeros(len(rows), int), lambda left, right: adjacency[left, right]
    )
    return pa.table(
        {
            "digest": tile["digest"],
            "node": tile["vec_id"],
            "root": tile["vec_id"].take(roots),
            "n_links": adjacency @ tile["copies"].to_numpy(),
        }
    )
