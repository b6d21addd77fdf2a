"""Nearest neighbours by inner product, with a vantage-point tree per shard of vectors.

Inner products don't obey the triangle inequality that such trees prune by.  One more
component turns them into distances: with M the greatest norm, a vector x becomes
(x, sqrt(M^2 - |x|^2)) and a query q becomes (q, 0), and the nearest vectors are then
those with the largest inner products.

Shards and blocks of queries have bounded sizes, so a task holds one of each whatever
the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

#: Vectors of a shard, queries of a block and vectors of a tree's leaf.
SHARD_ROWS, QUERY_ROWS, LEAF = 8192, 4096, 128
_ROUNDING = 1e-9


class VantageTree:
    """A vantage-point tree over the rows of ``points``, searched for many queries at once."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        far = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
        vantage = rows[np.argmax(far)]
        far = np.linalg.norm(self.points[rows] - self.points[vantage], axis=1)
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        return vantage, far[order[half - 1]], far[order[half]], self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, queries: np.ndarray, k: int, factor: float, cost, distance) -> tuple[np.ndarray, np.ndarray]:
        """Rows and costs of the ``k`` cheapest points for each query, ties to the smaller row.

        ``cost(which, rows)`` gives the costs of points for some of the queries, and
        ``distance(which, costs)`` turns costs into distances.  A half of a node is left
        out where ``factor`` times the least distance that the triangle inequality allows
        there exceeds the k-th best distance so far; with factor 1 the search is exact.
        """
        self.best = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1, dtype=np.int64)
        self.cost, self.distance = cost, distance
        self._visit(self.root, queries, np.arange(len(queries)), k, factor)
        return self.found, self.best

    def _visit(self, node, queries: np.ndarray, which: np.ndarray, k: int, factor: float) -> None:
        if not len(which):
            return
        if isinstance(node, np.ndarray):
            cost = np.concatenate([self.best[which], self.cost(which, node)], axis=1)
            rows = np.concatenate([self.found[which], np.broadcast_to(node, (len(which), len(node)))], axis=1)
            order = np.lexsort((rows, cost), axis=1)[:, :k]
            self.best[which], self.found[which] = np.take_along_axis(cost, order, 1), np.take_along_axis(rows, order, 1)
            return
        vantage, inner, outer, inside, outside = node
        to = np.linalg.norm(queries[which] - self.points[vantage], axis=1)
        near = to <= (inner + outer) / 2
        for nearer, first, second in ((near, inside, outside), (~near, outside, inside)):
            group, away = which[nearer], to[nearer]
            self._visit(first, queries, group, k, factor)
            gap = outer - away if second is outside else away - inner
            self._visit(second, queries, group[factor * gap <= self.distance(group, self.best[group, -1]) + _ROUNDING], k, factor)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that take part: not null, not zero, all components finite."""
    vector = F.col("embedding").cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    return vectors.select("vec_id", vector.alias("vector")).filter(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.  A
    query's own row is no candidate.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without a vec_id.  Vectors are
    compared with those of the same length.  A repeated vec_id counts once, with the
    smallest of its vectors.  ``factor`` above 1 prunes more and may miss neighbours.
    """
    known = staged(usable(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    size = known.agg(F.count("*").alias("n"), F.sum(is_query.cast("long")).alias("queries"), F.max(norm).alias("norm")).first()
    shards, blocks = max(1, -(-size.n // SHARD_ROWS)), max(1, -(-(size.queries or 0) // QUERY_ROWS))
    most = size.norm or 0.0
    width = F.size("vector").alias("width")
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = known.select("vec_id", "vector", width, place(shards).alias("shard"), each(blocks).alias("block"))
    queries = known.filter(is_query).select("vec_id", "vector", width, place(blocks).alias("block"), each(shards).alias("shard"))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(points) and len(asked):
            points = points.sort_values("vec_id")
            ids, x = points["vec_id"].to_numpy(), np.stack(points["vector"].to_numpy())
            query_ids, q = asked["vec_id"].to_numpy(), np.stack(asked["vector"].to_numpy())
            lift = np.sqrt(np.maximum(most**2 - np.einsum("ij,ij->i", x, x), 0))
            squares = np.einsum("ij,ij->i", q, q) + most**2

            def cost(which: np.ndarray, rows: np.ndarray) -> np.ndarray:
                # einsum adds in the same order for every pair, so equal vectors tie exactly
                less = -np.einsum("ij,kj->ik", q[which], x[rows])
                less[query_ids[which, None] == ids[rows]] = np.inf
                return less

            def distance(which: np.ndarray, costs: np.ndarray) -> np.ndarray:
                return np.sqrt(np.maximum(squares[which] + 2 * costs, 0))

            tree = VantageTree(np.column_stack([x, lift]))
            found, best = tree.search(np.column_stack([q, np.zeros(len(q))]), min(k, len(ids)), factor, cost, distance)
            of, at = np.nonzero(np.isfinite(best))
            rows = found[of, at]
            out = {"query_id": query_ids[of], "vec_id": ids[rows], "score": -best[of, at]}
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["width", "shard", "block"]
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
