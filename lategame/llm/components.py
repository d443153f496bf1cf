"""Connected components of a link table, computed by joins.

The links alternate between two rewritings until they stop changing. The first points
every neighbour above a node at the node's smallest neighbour; the second does so for
the neighbours below it. Both keep the components intact and the table no larger than
it was, and they end with each node linked to the smallest node of its component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lategame.llm.storage import stored


def smallest_linked(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the first item it is linked with, directly or not."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        np.minimum.at(root, pairs[:, 0], low)
        np.minimum.at(root, pairs[:, 1], low)
        np.minimum.at(root, before, root)
        root = root[root]
        if (root == before).all():
            return root


def _toward_smallest(links: DataFrame, above: bool) -> DataFrame:
    """Replace each node's links by links to its smallest neighbour."""
    down = links.select("a", "b")
    sides = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if above else down
    lowest = sides.groupBy("a").agg(F.min("b").alias("low"))
    joined = sides.join(lowest.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
    if above:
        # Neighbours above the node move to the smallest of the node and its neighbours.
        return joined.where("b > a").select(F.col("b").alias("a"), F.least("low", "node").alias("b")).distinct()
    # All links point down here: the node and its other neighbours move to the smallest.
    moved = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node.

    ``links`` has two long columns, the ends of each link, in either order; nulls and
    links of a node to itself are ignored. Returns ``node`` and ``root``, one row per
    node that has a link to another node. A table without links gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    now = stored(now.distinct(), "links")
    before = None
    while True:
        seen = Observation()
        step = _toward_smallest(_toward_smallest(now, above=True), above=False)
        mark = F.xxhash64("a", "b").cast("decimal(38,0)")
        now = stored(step.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(mark).alias("mark")), "links")
        state = tuple(seen.get.values())
        if state == before or not state or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
