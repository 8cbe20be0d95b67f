"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from indicator_mart.operators.skew import join_lookup
from indicator_mart.storage import with_staging_cleanup, stage


@with_staging_cleanup
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the two-column ``edges`` with the minimum id in its component.

    Returns ``node`` and ``component``. Alternates large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until every component is a star rooted at
    its minimum id. Paths shrink geometrically, the edge count never grows, and no step collects a
    node's adjacency list.
    """
    edges = stage(_orient_edges(edges, *edges.columns).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to its lowest-id neighbour."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = _lowest_neighbours(edges)
    rewired_edges = _orient_edges(
        join_lookup(edges, min_neighbours, ["high"]), "low", "lowest"
    )
    return rewired_edges.unionByName(
        min_neighbours.withColumnRenamed("lowest", "low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_lower")
    )
    return nodes.filter(col("has_lower") & (col("degree") > 1)).isEmpty()
