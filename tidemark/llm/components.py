"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def _relabel(edges: DataFrame, roots: DataFrame, side: str) -> DataFrame:
    known = roots.select(F.col("node").alias(side), F.col("root").alias("_root"))
    return edges.join(known, side, "left").withColumn(side, F.coalesce("_root", side)).drop("_root")


def _roots(parents: DataFrame) -> DataFrame:
    """Follow parents, which are always smaller, up to nodes without one."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("_above"))
        parents = saved(parents.join(above, "root", "left").select("node", F.coalesce("_above", "root").alias("root"), F.col("_above").isNotNull().alias("moved")), "roots")
        if parents.where("moved").isEmpty():
            return parents.select("node", "root")
        parents = parents.select("node", "root")


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b) except the smallest of each component.

    Every node hooks onto its smallest smaller neighbour; the trees are flattened
    and become the nodes of the next turn, until no link joins two trees.
    """
    edges = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    total = None
    while total is None or not edges.isEmpty():
        roots = _roots(saved(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), "parents"))
        if total is None:
            total = roots
        else:
            total = saved(_relabel(total, roots, "root").unionByName(roots.join(total.select("node"), "node", "left_anti")), "components")
        moved = _relabel(_relabel(edges, roots, "a"), roots, "b")
        edges = saved(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    return total
