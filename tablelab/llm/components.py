"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.session import shuffle_partitions
from tablelab.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. The edge count never grows, and a long path converges in a number of
    iterations roughly logarithmic in its length. Each iteration is checkpointed.
    """
    node_cols = edges.columns
    edges = checkpoint(
        _drop_self_loops_and_duplicates(
            edges.select(
                F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
            )
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return (
        _with_min_neighbor(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "smallest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return _drop_self_loops_and_duplicates(
        _with_min_neighbor(edges).selectExpr(
            "explode(array(node, other)) AS node", "smallest AS other"
        )
    )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each node and its neighbors. Salting avoids skew from high-degree nodes."""
    salted_edges = edges.withColumn(
        "salt",
        F.pmod(F.xxhash64("other"), F.lit(shuffle_partitions(edges.sparkSession))),
    )
    partial_mins = salted_edges.groupBy("node", "salt").agg(
        F.min("other").alias("smallest")
    )
    overall_min = F.least("node", F.min("smallest").over(Window.partitionBy("node")))
    return salted_edges.join(
        partial_mins.withColumn("smallest", overall_min), ["node", "salt"]
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either has a single edge to a root or has only incoming edges."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS points), struct(other AS node, 0 AS points)))"
    )
    role_count = F.sum("points") + F.max(1 - F.col("points"))
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
