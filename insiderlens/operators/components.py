"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Long chains shrink geometrically, the number of edges never grows,
and a node's neighbors are only ever aggregated and joined, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from insiderlens.operators.joins import join_salted
from insiderlens.scratch import materialize, scratch_tables


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) per connected node, where `root` is its component's smallest node."""
    endpoints = (src_col, dst_col)
    edges = edge_list.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    with scratch_tables(edge_list.sparkSession) as checkpoint:
        edges = checkpoint(edges.where(col("high") != col("low")).distinct())
        while not _has_converged(edges):
            edges = checkpoint(_small_star(_large_star(edges)))
        roots = edges.select("low", "low").distinct()
        return materialize(
            edges.select("high", "low").union(roots).toDF("node", "root")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low"))
    joined = join_salted(
        edges, min_neighbors.toDF("low", "smallest"), ["low"], "left", row_id="high"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = join_salted(edges, min_neighbors, ["high"], row_id="low")
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.where((col("is_high") == 1) & (col("links") > 1)).isEmpty()
