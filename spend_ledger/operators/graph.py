"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, the edge count never grows, and
each step only takes a minimum over a node's neighbours, so long chains and high-degree nodes are cheap.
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

from spend_ledger.operators.keyed import salted_join, skew_join
from spend_ledger.session import Scratch


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = skew_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute ``node, root`` pairs from undirected ``a, b`` edges, where the root is the component's minimum node.

    Root nodes have no row of their own in the result.
    """
    oriented_edges = links.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = scratch.stage(oriented_edges.filter(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = scratch.stage(_small_star(_large_star(edges)), replacing=edges)
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` to a table with one row per ``node``, defaulting to the node itself."""
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
