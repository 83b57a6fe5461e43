"""Nearest neighbours by inner product, with a vantage-point tree per shard.

One more coordinate brings all vectors to the same length, which makes the
largest inner product the least distance.  Distances obey the triangle
inequality, so a branch of a tree can be left out if its points differ too much
from the query in their distance to the vantage point.  `relax` times less
already counts as too much: 1 is an exact search, more is faster and misses some,
many of them where a few vectors are much longer than the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.scratch import Scratch

#: Vectors in a shard, queries searched for at once, and vectors in a leaf.
SHARD = 32_768
BLOCK = 4_096
LEAF = 1_024
#: Products may be off by this part of the lengths multiplied.
ROUNDING = 1e-12


@dataclass
class Node:
    rows: np.ndarray
    point: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over some rows of the points.  Each branch parts its points at the median distance from one of them."""
    if len(rows) <= LEAF:
        return Node(rows)
    point = points[rows[0]]
    distance = np.linalg.norm(points[rows] - point, axis=1)
    radius = float(np.median(distance))
    inside = distance <= radius
    if inside.all() or not inside.any():
        return Node(rows)
    return Node(rows, point, radius, build(points, rows[inside]), build(points, rows[~inside]))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each pair of rows, the same wherever the rows stand."""
    return np.einsum("ij,ij->i", left, right)


class Search:
    """The `count` best rows of a shard for a block of queries, the earlier of rows with equal scores."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, length: float, count: int, relax: float):
        room = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
        self.vectors, self.queries, self.relax = vectors, queries, relax
        self.tree = build(np.column_stack([vectors, room]), np.arange(len(vectors)))
        self.reach = (queries**2).sum(axis=1) + length**2
        self.slack = np.sqrt((queries**2).sum(axis=1)) * length
        self.scores = np.full((len(queries), count), -np.inf)
        self.rows = np.full((len(queries), count), -1)
        self.visit(self.tree, np.arange(len(queries)))

    def visit(self, node: Node, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if node.point is None:
            scores = np.concatenate([self.scores[queries], self.queries[queries] @ self.vectors[node.rows].T], axis=1)
            rows = np.concatenate([self.rows[queries], np.broadcast_to(node.rows, (len(queries), len(node.rows)))], axis=1)
            count = self.scores.shape[1]
            best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
            self.scores[queries] = np.take_along_axis(scores, best, axis=1)
            self.rows[queries] = np.take_along_axis(rows, best, axis=1)
            # a product of matrices rounds differently, so what may tie with the last place is compared exactly
            least = self.scores[queries].min(axis=1) - self.slack[queries] * ROUNDING
            close = ~(scores < least[:, None]) & (rows >= 0)
            for i in np.flatnonzero(close.sum(axis=1) > count):
                able = rows[i, close[i]]
                exact = products(np.broadcast_to(self.queries[queries[i]], (len(able), self.queries.shape[1])), self.vectors[able])
                first = np.lexsort((able, -exact))[:count]
                self.scores[queries[i]], self.rows[queries[i]] = exact[first], able[first]
            return
        centre = (node.point[:-1] ** 2).sum() + node.point[-1] ** 2
        product = self.queries[queries] @ node.point[:-1]
        distance = np.sqrt(np.maximum((self.queries[queries] ** 2).sum(axis=1) + centre - 2 * product, 0))
        near = distance <= node.radius
        self.visit(node.inside, queries[near])
        self.visit(node.outside, queries[~near])
        worst = np.sqrt(np.maximum(self.reach[queries] - 2 * self.scores[queries].min(axis=1), 0))
        open_ = ~(self.relax * np.abs(distance - node.radius) > worst + np.sqrt(self.reach[queries] * ROUNDING))
        self.visit(node.outside, queries[near & open_])
        self.visit(node.inside, queries[~near & open_])


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    return F.expr(f"coalesce(forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists({vector}, x -> x <> 0), false)")


def nearest(vectors: DataFrame, queries: Column, count: int = 20, relax: float = 1.0, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The `count` rows with the largest inner product for each row that `queries` picks, itself left out.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller key.  Unusable vectors take no part, and
    only vectors of the same dimension are compared.  Rows repeated exactly count once.  Equal vectors are searched
    for and found as one, so however many there are, no task has to hold them all.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = vectors.where(usable(vector) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    asked = rows.where("asks").select("id", "v").distinct()

    # of equal vectors, only the first count + 1 can be among anyone's nearest
    first = Window.partitionBy("v").orderBy("id")
    few = rows.select("id", "v").distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= count + 1)
    stored = scratch.store("vectors", few.groupBy("v").agg(F.min("id").alias("name"), F.array_sort(F.collect_list("id")).alias("ids")))
    wanted = asked.select("v").distinct()
    size = stored.agg(F.count("*").alias("n"), F.max(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)")).alias("longest")).first()
    shards, blocks = -(-size["n"] // SHARD) or 1, -(-wanted.count() // BLOCK) or 1
    length = float(np.sqrt(size["longest"] or 0.0))

    mark = F.xxhash64("v")
    left = stored.select("name", "v", F.pmod(mark, F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = wanted.select("v", F.pmod(mark, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(found: pa.Table, asking: pa.Table) -> pa.Table:
        empty = pa.table({"v": pa.array([], pa.list_(pa.float64())), "name": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not found.num_rows or not asking.num_rows:
            return empty
        found = found.sort_by("name")  # so that the earlier of two rows has the smaller key
        matrix = lambda table: table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        points, queries = matrix(found), matrix(asking)
        rows = Search(points, queries, length, count + 1, relax).rows
        query, slot = np.nonzero(rows >= 0)
        row = rows[query, slot]
        scores = products(queries[query], points[row])
        return pa.table({"v": asking["v"].combine_chunks().take(pa.array(query)), "name": found["name"].combine_chunks().take(pa.array(row)), "score": scores})

    keys = ["dimension", "shard", "block"]
    left, right = (side.withColumn("dimension", F.size("v")).groupBy(*keys) for side in (left, right))
    met = left.cogroup(right).applyInArrow(search, "v array<double>, name bigint, score double")

    best = Window.partitionBy("v").orderBy(F.desc("score"), "vec_id")
    met = met.join(stored.select("name", "ids"), "name").select("v", "score", F.explode("ids").alias("vec_id"))
    met = met.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= count + 1).groupBy("v").agg(F.array_sort(F.collect_list(F.struct("_n", "vec_id", "score"))).alias("best"))
    own = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("id")), 1, count)
    listed = asked.join(met, "v").select(F.col("id").alias("query_id"), F.posexplode(own).alias("at", "x"))
    return listed.select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")
