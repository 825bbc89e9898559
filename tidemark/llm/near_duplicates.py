"""Near-duplicate detection with b-bit MinHash, verifying every match on the full shingle sets.

1. A single pass computes each text's LSH band keys, a 64-byte signature and a digest of its shingle
   set. Texts with identical sets are deduplicated before any further processing.
2. Within each LSH bucket, pairs are filtered by the Hamming distance of their signatures. The
   connected components of the remaining pairs form candidate clusters.
3. The texts of each cluster are shuffled together once and compared exactly. A large but sparse
   cluster, such as a long chain, is compared bucket by bucket instead.

Both comparisons use `linking.find_spanning_links`, so no bucket or cluster is truncated or has to
fit in one task. The false negative rate at exactly the threshold is about 1 in 100,000 or lower.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tidemark.functions.columns import named
from tidemark.llm import arrays, minhash
from tidemark.llm.components import connected_components
from tidemark.llm.frames import select_id_and_text, with_bitmap_flag
from tidemark.llm.linking import find_spanning_links, with_group_sizes
from tidemark.operators.joins import lookup_join
from tidemark.sources.scratch import materialize

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
)

# Per-row overhead added to the text size. It bounds the rows, and hence the pairs, in a block.
_ROW_WEIGHT = 2048


def near_duplicate_components(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 2 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id`, `kept` and `n_rows`.

    Two documents are linked if their sets of `words`-word shingles have a Jaccard similarity
    greater than or equal to `threshold`. `component_id` is the smallest id in the component, and
    that document is marked `kept`. Texts are compared in full, regardless of length.

    A null, empty or blank text has no shingles and no links. The `n_rows` rows that share an id
    count as one document, with the links of all its texts and their maximum `n_shingles`. Rows with
    a null id and extra columns are ignored. Empty input returns no rows.
    """
    if words < 1 or not 0.35 <= threshold <= 1:
        raise ValueError("words must be positive, and threshold between 0.35 and 1")
    texts = select_id_and_text(docs, id_col, text_col).filter("doc_id is not null")
    signature_fn = partial(_compute_signatures, words=words, threshold=threshold)
    signatures = materialize(
        texts.mapInArrow(signature_fn, _SIGNATURES_SCHEMA), "signatures"
    )

    non_empty = signatures.filter("n_shingles > 0")
    signature_aggs = [first(name).alias(name) for name in ("bands", "sketch")]
    by_digest = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("node"), *signature_aggs
    )
    distinct_sets = materialize(by_digest, "sets")
    exact_links = lookup_join(
        non_empty.select("digest", "doc_id"),
        distinct_sets["digest", "node"],
        ["digest"],
    )

    buckets = distinct_sets.select("node", explode("bands").alias("group"))
    buckets = with_group_sizes(buckets.withColumn("weight", lit(_ROW_WEIGHT)))
    buckets = materialize(buckets, "buckets")
    clusters = _find_candidate_clusters(buckets, distinct_sets, threshold, block_bytes)
    candidates = _join_texts(
        comparison_groups(clusters, buckets, block_bytes), texts, block_bytes
    )
    compare_fn = partial(minhash.compare_texts, words=words, threshold=threshold)
    verified_links = find_spanning_links(candidates, compare_fn, block_bytes)
    roots = connected_components(
        verified_links.union(exact_links.select("doc_id", "node"))
    )

    size_aggs = [F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")]
    doc_stats = signatures.groupBy("doc_id").agg(*size_aggs)
    return doc_stats.join(roots, col("doc_id") == col("node"), "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) as component_id",
        "root is null as kept",
        "n_rows",
    )


def keep_one_of_each(
    docs: DataFrame, components: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs`, returning unchanged the rows that `near_duplicate_components` marks `kept`.

    If several rows share a kept id, the one with the lowest content hash is retained. All rows with
    a null id are retained. Only rows flagged by a bitmap prefilter on the id are shuffled.
    """
    affected_ids = components.filter("not kept or n_rows > 1").selectExpr(
        "doc_id as id", "kept"
    )
    affected_ids = materialize(affected_ids, "affected")
    rows = docs.select(named(id_col).cast("long").alias("id"), struct("*").alias("row"))
    rows = with_bitmap_flag(rows, col("id"), affected_ids.select("id"), "flagged")
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(xxhash64(to_json("row")))
    )
    first_per_id = (
        rows.filter("flagged").withColumn("place", row_number).filter("place = 1")
    )
    retained = first_per_id.join(affected_ids.filter("not kept"), "id", "left_anti")
    return rows.filter("not flagged").select("row.*").union(retained.select("row.*"))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_slices(batches):
        texts = arrays.to_python_list(batch["text"].cast(pa.binary()))
        shingle_sets = [minhash.shingle_set(text, words) for text in texts]
        minhashes = minhash.compute_minhashes(shingle_sets)
        row_offsets = np.arange(len(shingle_sets) + 1)
        band_keys = minhash.compute_band_keys(minhashes, threshold).ravel()
        sketches = minhash.pack_signatures(minhashes).view(np.uint8).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": arrays.list_array(band_keys, row_offsets * minhash.NUM_BANDS),
                "sketch": arrays.binary_array(
                    sketches, row_offsets * minhash.SKETCH_BYTES
                ),
            }
        )


def _find_candidate_clusters(
    buckets: DataFrame, distinct_sets: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Return each `node` that may have a near duplicate, with its `cluster`."""
    # Most buckets hold a single document, so join the signatures only after those are dropped.
    sketches = distinct_sets.selectExpr("node", "sketch as payload")
    members = buckets.join(sketches, "node").withColumn("draw", xxhash64("node"))
    compare_fn = partial(minhash.compare_sketches, threshold=threshold)
    roots = connected_components(find_spanning_links(members, compare_fn, block_bytes))
    return roots.selectExpr(
        "explode(array(node, root)) as node", "root as cluster"
    ).distinct()


def comparison_groups(
    clusters: DataFrame, buckets: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each candidate `node` to a comparison `group`: its cluster, or each of its buckets.

    Both strategies cover all candidate pairs. In the worst case, a text is replicated once per block
    of every group it belongs to, so each cluster uses the strategy with less replication.
    """
    num_copies = F.sum(ceil(col("group_weight") / block_bytes)).alias("copies")
    members = materialize(
        clusters.join(buckets.groupBy("node").agg(num_copies), "node"), "clusters"
    )
    is_sparse = avg("copies") < count("*") * _ROW_WEIGHT / block_bytes
    sparse_clusters = (
        members.groupBy("cluster").agg(is_sparse.alias("loose")).filter("loose")
    )
    if not sparse_clusters.count():
        return members.selectExpr("node", "cluster as group")
    members = lookup_join(members, sparse_clusters, ["cluster"], "left")
    by_bucket = buckets.join(members.filter("loose"), "node", "left_semi").select(
        "node", "group"
    )
    return by_bucket.union(members.filter("loose is null").select("node", "cluster"))


def _join_texts(groups: DataFrame, texts: DataFrame, block_bytes: int) -> DataFrame:
    flagged = with_bitmap_flag(
        texts, col("doc_id"), groups.select("node"), "flagged"
    ).filter("flagged")
    members = flagged.join(groups, col("doc_id") == col("node")).select(
        "group",
        "node",
        col("text").alias("payload"),
        # A text can't be split across blocks, so cap its weight at one block.
        least(octet_length("text") + _ROW_WEIGHT, lit(block_bytes)).alias("weight"),
        xxhash64(monotonically_increasing_id()).alias("draw"),
    )
    return with_group_sizes(materialize(members, "candidates"))
