"""Boilerplate removal for web pages using site style trees (Yi, Liu and Li, 2003).

All pages from a host are merged into one tree. Nodes whose presentation and content vary across
pages get a high importance score, while nodes that repeat are treated as part of the template.
Low-importance subtrees are then pruned from every page.

The merged tree is a DataFrame with one row per node, built with partial aggregation so that even
large hosts are distributed across all tasks. Pages with the same nodes share a *layout*, which is
classified once. Only hashes and counts are shuffled, unless the per-layout keep masks are too large
to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.columns import named
from tidemark.llm import arrays
from tidemark.llm.page_trees import fingerprint, parse_page
from tidemark.operators.joins import lookup_join
from tidemark.sources.scratch import materialize, new_scratch_path

_HOST_PATTERN = re.compile(
    r"\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^]]*\]|[^/?#:\s]*)"
)

# How much presentation entropy alone can raise a subtree's importance towards 1.
_PRESENTATION_WEIGHT = 0.25

# Minimum page count for entropy normalization, since two matching pages may just be duplicates.
_MIN_PAGES = 4

_PARSED_PAGE_SCHEMA = """layout long, digest long,
    nodes array<struct<
        key: long, parent: int, style: long, is_aside: boolean, article: int, prominence: int>>,
    blocks array<struct<node: int, feature: long, chars: int, linked_chars: int>>,
    texts array<string>"""


def extract_main_text(
    pages_df: DataFrame,
    *,
    threshold: float = 0.5,
    template_pages: int = 16,
    trust_markup: bool = True,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url`, `text` and `n_chars` per input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. A subtree is pruned if its importance is below `threshold` times that of the
    page's core node, the node with the most importance-weighted text. The core is always kept, so
    sites with a single page or only duplicates retain their articles. See `build_style_tree` for
    `template_pages`.

    Entropy cannot detect boilerplate that varies on every page, such as reader comments, or any
    boilerplate on sites with few pages. With `trust_markup`, subtrees marked up as menus, ads,
    forms, comments or similar therefore get zero importance. Text in an `article` or `main` element
    is favored as the core, and if it is selected, subtrees outside that element are pruned.

    Null or empty HTML and pages with no main text produce an empty string. A page with no host is
    treated as its own site. Duplicate pages count once in the tree, but each gets an output row.
    Ties for the core go to the first node. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must lie between 0 and 1, unlike {threshold}")
    parsed_df = parse_pages(pages_df, id_col, url_col, html_col)
    masks_df = _classify_layout_nodes(
        parsed_df, build_style_tree(parsed_df, template_pages), threshold, trust_markup
    )
    main_texts = F.filter("texts", lambda _, i: col("stays")[col("homes")[i]])
    joined_df = parsed_df.withColumn("homes", col("blocks.node")).join(
        masks_df, "layout", "left"
    )
    cleaned_df = joined_df.select(
        "page_id", "url", array_join(main_texts, "\n\n").alias("text")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def parse_pages(
    pages_df: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Parse each page into `nodes`, `blocks` and `texts`, materialized to avoid reparsing."""
    string_cols = (named(name).cast("string") for name in (url_col, html_col))
    raw_df = pages_df.select(named(id_col), *string_cols).toDF("page_id", "url", "text")
    parsed_fields = StructType.fromDDL(_PARSED_PAGE_SCHEMA)
    schema = StructType([*raw_df.schema[:2], *parsed_fields])
    row_type = pa.struct(to_arrow_schema(parsed_fields))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            urls, htmls = (_decode_strings(batch[name]) for name in ("url", "text"))
            trees = pa.array(list(map(_parse_page, urls, htmls)), row_type)
            yield pa.record_batch(
                [*batch.columns[:2], *trees.flatten()], names=schema.names
            )

    path = new_scratch_path(pages_df.sparkSession, "parsed-pages")
    raw_df.mapInArrow(parse_batches, schema).write.parquet(path, compression="zstd")
    return pages_df.sparkSession.read.schema(schema).parquet(path)


def build_style_tree(parsed_df: DataFrame, template_pages: int = 16) -> DataFrame:
    """Aggregate parsed pages into one row of statistics per node `key` of each site.

    `pages` is the number of pages containing the node, and `chars` is its mean text length.
    `presentation` is the entropy of the node's styles. `content` is the fraction of its text that is
    neither linked nor repeated, where repetition is the entropy of a block's distribution across
    pages. Both entropies are normalized to reach 1 at the node's page count, capped at
    `template_pages`, so a rotating banner counts as template regardless of site size.
    """
    if template_pages < 2:
        raise ValueError(
            f"It takes two pages or more to make a template, not {template_pages}"
        )
    distinct_pages_df = parsed_df.select(
        "digest", "nodes.key", "nodes.style", "blocks"
    ).distinct()
    distinct_pages_df = materialize(distinct_pages_df, "skeletons")

    def normalize_entropy(entropy: Column, page_count: Column) -> Column:
        clamped_count = least(
            greatest(page_count, lit(_MIN_PAGES)), lit(template_pages)
        )
        return least(entropy / log(clamped_count), lit(1.0))

    entropy = log(F.sum("count")) - F.sum(col("count") * log("count")) / F.sum("count")
    style_groups = distinct_pages_df.select(inline(arrays_zip("key", "style"))).groupBy(
        "key", "style"
    )
    page_count = F.sum("count")
    nodes = style_groups.count().groupBy("key")
    nodes = nodes.agg(
        page_count.alias("pages"),
        normalize_entropy(entropy, page_count).alias("presentation"),
    )

    blocks_df = distinct_pages_df.select("digest", "key", inline("blocks"))
    char_sums = [F.sum(name).alias(name) for name in ("chars", "linked_chars")]
    page_groups = blocks_df.groupBy(
        col("key")[col("node")].alias("key"), "feature", "digest"
    )
    site_groups = page_groups.agg(count("*").alias("count"), *char_sums).groupBy(
        "key", "feature"
    )
    features_df = site_groups.agg(F.round(entropy, 2).alias("spread"), *char_sums)
    # Rounding the entropy keeps the number of buckets per node small, regardless of page count.
    buckets_df = lookup_join(
        features_df.groupBy("key", "spread").agg(*char_sums), nodes, ["key"]
    )
    uniqueness = 1 - normalize_entropy(col("spread"), col("pages"))
    content_score = F.sum((col("chars") - col("linked_chars")) * uniqueness) / F.sum(
        "chars"
    )
    mean_chars = F.sum(col("chars") / col("pages"))
    content_df = buckets_df.groupBy("key").agg(
        content_score.alias("content"), mean_chars.alias("chars")
    )
    return nodes.join(content_df, "key", "left").fillna(0.0, ["content", "chars"])


def _decode_strings(values: pa.Array) -> list[str]:
    raw_values = arrays.to_python_list(values.cast(pa.large_binary()).fill_null(b""))
    return [value.decode(errors="replace") for value in raw_values]


def _parse_page(url: str, html: str) -> tuple:
    nodes, blocks = parse_page(html, _HOST_PATTERN.match(url.lower())[1] or html)
    layout = fingerprint(
        repr([(node.key, node.is_aside, node.prominence) for node in nodes])
    )
    block_stats = [block[:-1] for block in blocks]
    digest = fingerprint(repr([block_stats, [node.style for node in nodes]]), layout)
    return layout, digest, nodes, block_stats, [block.text for block in blocks]


def _classify_layout_nodes(
    parsed_df: DataFrame, style_tree_df: DataFrame, threshold: float, trust_markup: bool
) -> DataFrame:
    """Compute each layout's per-node keep mask as the `stays` column.

    A layout has no more nodes than a single page, which bounds the size of each collected list.
    """
    node_fields = ["key", "parent", "is_aside", "article", "prominence"]
    layouts_df = parsed_df.select(
        "layout", *(f"nodes.{name}" for name in node_fields)
    ).distinct()
    nodes_df = layouts_df.select("layout", posexplode(arrays_zip(*node_fields)))
    scored_df = lookup_join(
        nodes_df.select("layout", "pos", "col.*"), style_tree_df, ["key"]
    )
    if not trust_markup:
        markup_defaults = {
            "is_aside": lit(False),
            "article": lit(-1),
            "prominence": lit(0),
        }
        scored_df = scored_df.withColumns(markup_defaults)
    node_struct = struct("pos", *node_fields[1:], "presentation", "content", "chars")
    trees_df = scored_df.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )

    def compute_masks(layouts: pa.Array) -> pa.Array:
        masks = [_compute_keep_mask(layout.as_py(), threshold) for layout in layouts]
        return pa.array(masks, pa.list_(pa.bool_()))

    keep_mask = arrow_udf(compute_masks, "array<boolean>")("nodes")
    return materialize(trees_df.select("layout", keep_mask.alias("stays")), "layouts")


def _compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep each node's own text, scoring bottom-up and pruning top-down."""

    def compute_importance(node: dict, content: float) -> float:
        return content + _PRESENTATION_WEIGHT * node["presentation"] * (1 - content)

    chars = [0 if node["is_aside"] else node["chars"] for node in nodes]
    if not (text_indices := [i for i, size in enumerate(chars) if size]):
        return [False] * len(nodes)
    scores = [compute_importance(node, node["content"]) for node in nodes]
    core_weights = [
        1 + n["prominence"] * score if n["prominence"] else score
        for n, score in zip(nodes, scores)
    ]
    core_idx = max(text_indices, key=lambda i: (core_weights[i] * chars[i], chars[i]))
    min_score = threshold * scores[core_idx]
    core_article = nodes[core_idx]["article"]

    weighted_content = [node["content"] * size for node, size in zip(nodes, chars)]
    keep_subtree = [False] * len(nodes)
    core_path = {core_idx}
    for i, node in reversed(list(enumerate(nodes))):
        subtree_score = (
            compute_importance(node, weighted_content[i] / chars[i]) if chars[i] else 0
        )
        is_eligible = chars[i] > 0 and core_article in (-1, node["article"])
        keep_subtree[i] = i in core_path or is_eligible and subtree_score >= min_score
        if i:
            weighted_content[node["parent"]] += subtree_score * chars[i]
            chars[node["parent"]] += chars[i]
            core_path |= {node["parent"]} if i in core_path else set()
    for i, node in enumerate(nodes[1:], 1):
        keep_subtree[i] &= keep_subtree[node["parent"]]
    scope_mask = [core_article < 0 or node["article"] >= 0 for node in nodes]
    return [
        keep and in_scope and score >= min_score
        for keep, in_scope, score in zip(keep_subtree, scope_mask, scores)
    ]
