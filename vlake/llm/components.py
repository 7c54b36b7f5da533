"""Connected components of a large graph by alternating star contractions.

Every round hangs the neighbours of each node on their smallest common node, first
the larger neighbours, then the smaller ones, until every component is a star around
its smallest node. Minimums are aggregated before they are joined back, so a node
with very many links is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").where("b <> low").select(F.col("low").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` have a < b."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(lowest, "b").where("a <> low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(lowest.select(F.col("low").alias("a"), "b")).distinct()


def connected(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every linked node but that one.

    ``links`` has two integer columns ``a`` and ``b``; loops and repeats are allowed.
    After ``rounds`` rounds it stops early: nodes with equal values are then
    connected, but connected nodes may still differ.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    state, done = None, 0
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        done += 1
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or done == rounds:
            return links.groupBy("b").agg(F.min("a").alias("component")).withColumnRenamed("b", "node")
        state = now
