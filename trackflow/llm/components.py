"""Connected components of a graph represented as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from trackflow.operators.lookup import Lookup
from trackflow.sources.workspace import materialize, materialize_with_aggregates


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of node pairs using union-find within a single task.

    ``roots`` maps each node to the smallest known node in its component and is updated in place.
    """
    while len(left):
        left, right = roots[left], roots[right]
        needs_merge = left != right
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a (``left``, ``right``) edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted from the result. In each iteration, a node takes its smallest neighbour as its parent. Its
    edge to that parent is redirected to the grandparent, and its other edges to the parents of their endpoints. Path
    lengths halve in each iteration and the edge count never grows. High-degree nodes only go through aggregations
    and lookups, so their edges are never collected into a single group.
    """
    endpoints = greatest("left", "right").alias("node"), least("left", "right").alias(
        "neighbour"
    )
    edges_df = materialize(
        input_edges_df.filter(col("left") != col("right")).select(*endpoints).distinct()
    )
    while True:
        parent_lookup = Lookup(
            edges_df.groupBy("node").agg(F.min("neighbour").alias("parent")), ["node"]
        )
        is_parent_edge = col("neighbour") == col("parent")
        left_rewired_df = parent_lookup.attach(edges_df, "inner").select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("left"),
            col("neighbour").alias("node"),
            is_parent_edge.alias("stays"),
        )
        rewired_df = parent_lookup.attach(left_rewired_df, costly=True).withColumn(
            "right", coalesce("parent", "node")
        )
        is_changed = (~col("stays") | isnotnull("parent")).alias("changed")
        materialized_df, metrics = materialize_with_aggregates(
            rewired_df.select(*endpoints, is_changed), changes=count_if("changed")
        )
        if not metrics["changes"]:
            return parent_lookup.table.withColumnRenamed("parent", "root")
        edges_df = materialized_df.filter(col("node") != col("neighbour")).drop(
            "changed"
        )
