"""Connected components of a graph of any size, as joins and aggregates.

Each round first ties the larger neighbours of every node to the smallest node
it sees, then ties what lies below a node to the smallest there.  Long chains
shorten by about half a round until all nodes hang on the smallest of their
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.tables import stored


def _tie(edges: DataFrame, keep_node: bool) -> DataFrame:
    """Replace the edges (a, b) of each node a by edges to the least of a and its b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = edges.join(least, "a")
    if keep_node:
        ends = F.explode(F.array("a", "b"))
        joined = joined.select(ends.alias("a"), F.col("least").alias("b"))
    else:
        joined = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.where("a > b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for each node with a link; the component is its smallest node.

    Links may repeat or run either way; those with a null end or from a node to itself are ignored.
    """
    a, b = F.greatest(left, right), F.least(left, right)
    edges = stored(links.where(F.col(left) != F.col(right)).select(a.alias("a"), b.alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_tie(_tie(both, False), True), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
