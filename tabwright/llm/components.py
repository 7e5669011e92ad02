"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tabwright.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to the ``root`` of its component. Root nodes have no output row.

    The root is the smallest node in the component. In each iteration, a node's parent is its smallest neighbour.
    The edge to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints, so
    path lengths halve and the edge count never grows (Liu and Tarjan, 2019). Parents are computed by partial
    aggregation, and adaptive execution handles join skew on a large component's root. Each iteration is checkpointed.
    """
    edges = materialize(
        edges_df.select(*_orient_edge(col("a"), col("b")))
        .filter("node != root")
        .distinct()
    )
    n_changed = edges.rows
    while n_changed:
        parents_df = materialize(
            edges.frame.groupBy("node").agg(F.min("root").alias("parent"))
        ).frame
        joined_df = edges.frame.join(parents_df, "node").join(
            parents_df.toDF("root", "beyond"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        endpoints = _orient_edge(
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("beyond", "root"),
        )
        updated_df = joined_df.select(
            *endpoints, (~is_parent_edge | col("beyond").isNotNull()).alias("moved")
        ).filter("node != root")
        edges = materialize(
            updated_df.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            moves=count_if("moved"),
        )
        n_changed = edges.observed["moves"]
    return edges.frame.select("node", "root")


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return greatest(src, dst).alias("node"), least(src, dst).alias("root")
