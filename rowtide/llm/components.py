"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node to the smallest one."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(node, component)`` for every linked node; a component is named by its smallest node.

    Alternating large-star and small-star steps turn each component into a
    star around its smallest node.  Rounds grow with the logarithm of the
    longest path.  Links with a null end or of a node to itself join nothing.
    """
    a, b = F.col(left), F.col(right)
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = cut_lineage(_small_star(_large_star(links)))
    centres = links.select(F.col("v").alias("node")).distinct()
    return links.toDF("node", "component").unionByName(centres.withColumn("component", F.col("node")))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column) of a linked matrix that keep its connected parts together."""
    n, m = linked.shape
    label, forest = np.arange(n + m), []
    while True:
        open_ = linked & (label[:n, None] != label[None, n:])
        rows = np.flatnonzero(open_.any(axis=1))
        if not len(rows):
            return forest
        for r, c in zip(rows.tolist(), open_[rows].argmax(axis=1).tolist(), strict=True):
            a, b = label[r], label[n + c]
            if a != b:
                forest.append((r, c))
                label[label == max(a, b)] = min(a, b)
