"""Distributed connected components of a document graph, never collecting one into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from segue.plans.checkpoints import measure, stage
from segue.plans.joins import lookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return `doc_id, class_id` for each non-root node. `class_id` is its component's minimum ID.

    `raw_edges` has two ID columns. Each node takes its smallest neighbour as its parent. Each
    iteration then halves the parent chains and relinks the remaining edges to the parents (Liu and
    Tarjan, 2019), until every component is a star. The edge count never increases.
    """
    edges = _canonicalize_edges(
        raw_edges.toDF("one", "other").withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        min_neighbours = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        parents = measure(min_neighbours)
        with_parent = lookup(edges.selectExpr("high AS node", "low"), parents, ["node"])
        renamed = with_parent.selectExpr(
            "node AS high", "parent AS high_parent", "low AS node"
        )
        updated_edges = lookup(renamed, parents, ["node"], "left").selectExpr(
            "if(node = high_parent, high, high_parent) AS one",
            "coalesce(parent, node) AS other",
            "node <> high_parent OR parent IS NOT NULL AS moved",
        )
        edges = _canonicalize_edges(updated_edges)
    return edges.selectExpr("high AS doc_id", "low AS class_id")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the `high` ID to the `low` ID, dropping duplicates and self-loops."""
    endpoints = [
        greatest("one", "other").alias("high"),
        least("one", "other").alias("low"),
    ]
    deduped = (
        edges.filter("one <> other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
    return stage(deduped).frame
