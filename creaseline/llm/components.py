"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.common import checkpointed


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Adds to each (node, other) pair the smallest node among the node itself and its others."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(smallest.select("node", F.least("node", "least").alias("least")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them; edges point from the larger node."""
    starred = _to_smallest(edges)
    moved = starred.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return moved.filter("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge; the component is its smallest node.

    ``edges`` has the long columns ``node`` and ``other``, in either direction;
    loops are ignored and nulls must not occur. Each round links nodes to ever
    smaller ones, map-side minima absorb nodes with very many edges, and the
    number of rounds grows with the logarithm of the graph. Every round is
    checkpointed.
    """
    current = checkpointed(
        edges.filter("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select("node", F.col("other").alias("component"))
        before = state
        current = checkpointed(_small_star(_large_star(current)))
