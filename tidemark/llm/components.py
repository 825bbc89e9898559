"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tidemark.operators.joins import lookup_join
from tidemark.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `links` is an edge list with two id columns. Every step is a partial aggregation or a join whose
    skewed keys adaptive query execution splits, so no task has to hold an entire component. Each
    iteration is materialized to scratch storage.
    """
    id_cols = links.columns
    edges = links.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = edges.filter("node != root")
    while True:
        min_max_aggs = [F.min("root").alias("parent"), F.max("root").alias("highest")]
        parents = materialize(edges.groupBy("node").agg(*min_max_aggs), "parents")
        grandparents = parents.selectExpr("node as parent", "parent as grandparent")
        not_converged = "parent != highest or grandparent is not null"
        if (
            not lookup_join(parents, grandparents, ["parent"], "left")
            .filter(not_converged)
            .count()
        ):
            return parents.selectExpr("node", "parent as root")
        edges = materialize(_contract_edges(edges, parents, grandparents), "edges")


def _contract_edges(
    edges: DataFrame, parents: DataFrame, grandparents: DataFrame
) -> DataFrame:
    """Attach each node and its smaller neighbours to their minimum, then to that node's parent."""
    child = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    stars = lookup_join(edges, parents, ["node"]).select(child.alias("node"), "parent")
    joined = lookup_join(stars, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("grandparent", "parent").alias("root")
    ).distinct()
