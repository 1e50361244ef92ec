"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefair.llm.tables import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 to n-1 over the edges (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Links from each node's neighbours, chosen by ``keep``, to the smallest of node and neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = edges.join(smallest, "a")
    moved = linked.where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved if keep == "b > a" else moved.union(smallest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that has an edge to
    another node; ``component`` is the smallest node reachable from it.

    Large-star and small-star steps alternate until each node links straight to
    its component, after a number of rounds that grows with the logarithm of the
    longest path. Each round is stored, and no node's neighbours are gathered.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, "b > a").where("a <> b").distinct()
        links = stored(_to_smallest(large, "b < a").where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
