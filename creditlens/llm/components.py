"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import written


def _towards_least(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the least node that `node` knows, itself included."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its least neighbour."""
    both = edges.union(edges.select("other", "node"))
    linked = _towards_least(both).where("other > node")
    return linked.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    linked = _towards_least(edges)
    ends = F.explode(F.array("node", "other")).alias("node")
    return linked.select(ends, F.col("least").alias("other")).where("node > other").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the least node it is connected to.

    Returns (node, root) for nodes other than roots. Large and small stars alternate until nothing
    changes, which takes about as many steps as the logarithm of a component's size; a node's
    links never meet in one task, as each step only needs their minimum. Links from a node to
    itself and links with a null end are ignored.
    """
    proper = edges.where("a != b")
    current = written(proper.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "edges")
    seen = None
    while (state := _state(current)) != seen:
        seen = state
        current = written(_small_star(_large_star(current)), "edges")
    return current.select("node", F.col("other").alias("root"))


def _state(edges: DataFrame) -> tuple:
    codes = F.xxhash64("node", "other")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(codes, 20)), F.bit_xor(codes)).first())
