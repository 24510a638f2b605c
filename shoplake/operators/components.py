"""Connected components of a graph given as an edge table.

Alternates two local rewrites until nothing changes. The first links every
larger neighbour of a node to the node's smallest neighbour, the second links
every smaller neighbour to it. Each keeps components intact and shortens
paths, so the edges end as stars around each component's smallest node after
a number of rounds that grows with the logarithm of the graph's size. No step
gathers a node's neighbours in one place: they meet in a partial ``min`` and
an equi-join, which adaptive execution splits when one node has many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.staging import staged


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least_b"))


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of node and neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_smallest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least_b").alias("b")).distinct())


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest neighbour."""
    least = _smallest(edges)
    others = (edges.join(least, "a").where("b > least_b")
              .select(F.col("b").alias("a"), F.col("least_b").alias("b")))
    return others.unionByName(least.withColumnRenamed("least_b", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge to a different node.

    ``edges`` has two columns of one orderable type; direction, repeats, self
    links and edges with a null end do not matter. ``component`` is the
    smallest node reachable. Nodes without a link are not listed.
    """
    first, second = edges.columns
    pairs = (edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where(F.col(first).isNotNull() & F.col(second).isNotNull()).where("a > b").distinct())
    pairs, state = staged(pairs, "components"), None
    while True:
        sums = pairs.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if sums == state or not sums[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = sums
        pairs = staged(_smaller_to_smallest(_larger_to_smallest(pairs)), "components")
