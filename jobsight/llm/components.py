"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.tables import saved


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: link the neighbours of each node to its smallest neighbour.

    ``edges`` holds (high, low) with high > low. The steps move links and never
    add any, and only minima are gathered, so a hub's neighbours never meet in
    one task.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("low"), F.col("high")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = edges.join(least, edges.low == least.node).select("high", F.col("least").alias("low"))
    else:
        least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        joined = edges.join(least, edges.high == least.node)
        moved = joined.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")).select("e.*")
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has two long columns, in any order and with repeats; rows with
    NULL and links of a node to itself say nothing. Nodes without links to others are
    not listed.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = saved(edges.where(a.isNotNull() & b.isNotNull()).where("high > low").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        edges = saved(_towards_smallest(_towards_smallest(edges, True), False), "links")


def local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Smallest position reachable from each of ``count`` positions over the links (a, b)."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    return root
