"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwatch.llm.storage import settle


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node each linked node reaches: ``node, component``.

    ``links`` has two integer columns ``a, b``; direction, repeats and self-links do not
    matter.  Every round points the neighbours of each node at the smallest of them,
    first the larger neighbours and then the smaller ones, so a component becomes a star
    in a number of rounds that grows with the logarithm of its size.  A node with very
    many links is only ever aggregated or joined, never gathered.
    """
    pairs = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = settle(large.distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b"))
        small = settle(small.distinct())
        # A star forest: every node points at one node, which points nowhere.
        if not (small.groupBy("a").count().where("count > 1").union(
                small.join(small.select(F.col("a").alias("b")), "b", "left_semi").groupBy("a").count())).take(1):
            break
        pairs = small
    tops = small.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)


class Forest:
    """Union-find over the numbers 0 to n - 1; the smallest number names a set."""

    def __init__(self, n: int) -> None:
        self.up = np.arange(n)

    def find(self, x: int) -> int:
        up = self.up
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return int(x)

    def join(self, x: int, y: int) -> bool:
        """Unite the sets of x and y; false if they were one already."""
        x, y = sorted((self.find(x), self.find(y)))
        self.up[y] = x
        return x != y

    def roots(self) -> np.ndarray:
        up = self.up
        while (up[up] != up).any():
            up = up[up]
        self.up = up
        return up
