"""Vectors with the largest inner product, searched in vantage-point trees.

The vectors are dealt into shards of about equal size and the queries into
blocks; every pair of a shard and a block is one unit of work.  A shard's
vectors are lifted by one coordinate so that the nearest in distance has the
largest inner product, and form vantage-point trees, one for each range of
lengths: beside a far longer vector all others would seem equally near.  A
subtree is passed over when the triangle inequality, relaxed by a factor, says
that it holds nothing as good: factor 1 gives the exact result, less prunes
more.  Distances only rule vectors out, with a margin for their rounding; the
rest is ranked by inner product and id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD, BLOCK, LEAF = 8192, 4096, 256


def build_tree(points: np.ndarray, members: np.ndarray, leaf: int = LEAF):
    """A leaf is an array of point numbers; a node is (vantage point, radius, inside, outside)."""
    if len(members) <= leaf:
        return members
    # The point farthest from the first one spreads the distances well.
    far = members[np.argmax(((points[members] - points[members[0]]) ** 2).sum(1))]
    distance = np.sqrt(((points[members] - points[far]) ** 2).sum(1))
    radius = np.median(distance)
    inside = distance <= radius
    if inside.all() or not inside.any():
        return members
    return far, radius, build_tree(points, members[inside], leaf), build_tree(points, members[~inside], leaf)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths; squares of very large or small components neither overflow nor vanish."""
    largest = np.abs(vectors).max(1)
    return largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(1))


class Search:
    """The best rows of a shard for a block of queries; all queries walk a tree together.

    Rows are numbered by ascending id, so the smaller number wins a tie.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.ids, self.vectors, self.query_ids, self.queries, self.k, self.factor = ids, vectors, query_ids, queries, k, factor
        self.length = lengths(queries)
        self.lifted = np.column_stack([queries / self.length[:, None], np.zeros(len(queries))])
        # Exceeds the rounding of any sum over the components of vectors no longer than 1.
        self.margin = 16 * (vectors.shape[1] + 8) * np.finfo(float).eps
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), len(ids))

    def walk(self, rows: np.ndarray) -> None:
        """Search a tree of ``rows``, scaled so that the longest vector has length 1."""
        self.rows, self.longest = rows, lengths(self.vectors[rows]).max()
        points = self.vectors[rows] / self.longest
        self.points = np.column_stack([points, np.sqrt(np.maximum(1 - (points**2).sum(1), 0))])
        active = np.arange(len(self.queries))
        self.visit(build_tree(self.points, np.arange(len(rows))), active[~(self.least(active) > 1 + self.margin)])

    def least(self, active: np.ndarray) -> np.ndarray:
        """The score to reach, for queries and vectors scaled as in the tree."""
        return self.best[active, -1] / self.length[active] / self.longest

    def visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            for begin in range(0, len(node), LEAF):
                self.rank(node[begin : begin + LEAF], active)
            return
        vantage, radius, inside, outside = node
        gap = np.sqrt(((self.lifted[active] - self.points[vantage]) ** 2).sum(1)) - radius
        near = gap <= 0
        self.visit(inside, active[near])
        self.visit(outside, active[~near])
        # The other side holds nothing nearer than the distance to the border.
        reach = np.sqrt(np.maximum(2 - 2 * self.least(active) + self.margin, 0))
        open_side = ~(np.abs(gap) > self.factor * reach + self.margin)
        self.visit(outside, active[near & open_side])
        self.visit(inside, active[~near & open_side])

    def rank(self, leaf: np.ndarray, active: np.ndarray) -> None:
        rows = self.rows[leaf]
        score = self.lifted[active] @ self.points[leaf].T
        own = self.query_ids[active][:, None] == self.ids[rows]
        score[own] = -np.inf
        least = self.least(active)
        if len(leaf) >= self.k:
            least = np.maximum(least, np.partition(score, -self.k, axis=1)[:, -self.k] - self.margin)
        # All that may tie with the last place go on to the exact comparison.
        query, column = np.nonzero(~(score < (least - self.margin)[:, None]) & ~own)
        if not len(query):
            return
        row, step = rows[column], max(1, 2**21 // self.vectors.shape[1])
        exact = np.concatenate([(self.vectors[row[i : i + step]] * self.queries[active[query[i : i + step]]]).sum(1)
                                for i in range(0, len(row), step)])
        query = active[query]
        changed = np.unique(query)
        query = np.concatenate([np.repeat(changed, self.k), query])
        exact = np.concatenate([self.best[changed].ravel(), exact])
        row = np.concatenate([self.found[changed].ravel(), row])
        order = np.lexsort((row, -exact, query))
        first = order[np.searchsorted(query[order], changed)[:, None] + np.arange(self.k)]
        self.best[changed], self.found[changed] = exact[first], row[first]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one shard for each query as (query id, id, score), ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the first k and one, the query's own, can count.
    point = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    rows = np.argsort(point, kind="stable")
    rows = np.sort(rows[np.arange(len(rows)) - np.searchsorted(point[rows], point[rows]) <= k])
    ids, vectors = ids[rows], vectors[rows]
    search = Search(ids, vectors, query_ids, queries, k, factor)
    # Lengths within one tree differ by less than a factor of 4; the longest come first, as they score highest.
    size = np.frexp(lengths(vectors))[1] // 2
    for one in np.unique(size)[::-1]:
        search.walk(np.flatnonzero(size == one))
    found = search.found < len(ids)
    return query_ids[np.nonzero(found)[0]], ids[search.found[found]], search.best[found]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """For every query the ``k`` vectors with the largest inner product.

    Both frames have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns query_id, rank (from 1), vec_id and score, computed in double
    precision; ties go to the smaller vec_id.  Rows with the query's own
    vec_id are no candidates.  Rows without id and vectors that are null, zero
    or not finite take no part, and only vectors of equal length meet.  With
    fewer than ``k`` candidates all are returned.
    """
    vectors, queries = usable(vectors), usable(queries)
    shards, blocks = (max(1, math.ceil(frame.count() / size)) for frame, size in ((vectors, SHARD), (queries, BLOCK)))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn("length", F.size("embedding")).withColumn(
            own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search_shard(left.vec_id.to_numpy(), np.vstack(left.embedding.to_list()),
                             right.vec_id.to_numpy(), np.vstack(right.embedding.to_list()), k, factor)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    cell = ["length", "shard", "block"]
    found = dealt(vectors, "shard", shards, "block", blocks).groupBy(*cell).cogroup(
        dealt(queries, "block", blocks, "shard", shards).groupBy(*cell)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
