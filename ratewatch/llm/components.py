"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.scratch import Scratch


def _stars(links: DataFrame) -> DataFrame:
    """One round on links (a, b) with a > b: every node's larger neighbours, then all its smaller ones, move to the least.

    Both steps keep the components.  Minima are aggregated before they are
    joined, so a node with very many links is no burden to one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(a, b) for every linked node a but each component's least node b.  `links` has bigint columns a and b, in any order."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = scratch.store(f"{name}-0", links)
    state, step = None, 0
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return links
        state, step = now, step + 1
        links = scratch.store(f"{name}-{step}", _stars(links))
        scratch.drop(f"{name}-{step - 1}")
