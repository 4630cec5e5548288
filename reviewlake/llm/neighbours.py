"""Nearest neighbours by cosine with vantage-point trees, one for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.vectors import matrix, unit, usable
from reviewlake.session import materialize

LEAF = 128  # vectors below which a tree does not branch
SHARD = 8192  # vectors of a shard, on average
QUERIES = 4096  # queries that search a shard at once, on average
ROUNDING = 1e-7  # what distances may be off by


class Node(NamedTuple):
    """A vantage point with the median distance to it, or a leaf; ``rows`` are positions."""

    rows: np.ndarray
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * a @ b.T, 0))


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over unit vectors: inside holds those at most the median distance from the vantage point."""
    if len(rows) <= LEAF:
        return Node(rows)
    point, rest = rows[:1], rows[1:]
    away = _distance(vectors[rest], vectors[point])[:, 0]
    radius = float(np.median(away))
    near = away <= radius
    if near.all():  # many equal distances do not split
        return Node(rows)
    return Node(point, radius, build_tree(vectors, rest[near]), build_tree(vectors, rest[~near]))


class Search:
    """The nearest ``k`` rows found so far for a block of queries."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, k: int, relax: float):
        self.vectors, self.queries, self.relax = vectors, queries, relax
        self.away = np.full((len(queries), k), np.inf)
        self.rows = np.full((len(queries), k), -1)

    def look(self, rows: np.ndarray, who: np.ndarray) -> np.ndarray:
        away = _distance(self.queries[who], self.vectors[rows])
        k = self.away.shape[1]
        all_away = np.hstack([self.away[who], away])
        all_rows = np.hstack([self.rows[who], np.broadcast_to(rows, away.shape)])
        best = np.argpartition(all_away, k - 1, axis=1)[:, :k]
        self.away[who], self.rows[who] = np.take_along_axis(all_away, best, 1), np.take_along_axis(all_rows, best, 1)
        return away

    def visit(self, node: Node, who: np.ndarray) -> None:
        """Search a subtree for the queries ``who``, the nearer side first."""
        if not len(who):
            return
        away = self.look(node.rows, who)
        if node.inside is None:
            return
        away = away[:, 0]
        inner = away <= node.radius
        self.visit(node.inside, who[inner])
        self.visit(node.outside, who[~inner])
        # By the triangle inequality the other side is at least |away - radius| from the query.
        worth = np.abs(away - node.radius) <= self.away[who].max(1) * self.relax + ROUNDING
        self.visit(node.outside, who[inner & worth])
        self.visit(node.inside, who[~inner & worth])


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, by the same steps for every pair, so that equal vectors tie."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _nearest_points(points: np.ndarray, queries: np.ndarray, k: int, relax: float) -> Iterator[np.ndarray]:
    """For every query the points that may be among the nearest ``k``, all that tie for the last place included."""
    spare = min(k + 4, len(points))
    search = Search(points, queries, spare, relax)
    search.visit(build_tree(points, np.random.default_rng(5).permutation(len(points))), np.arange(len(queries)))
    last = np.partition(search.away, min(k, spare) - 1, axis=1)[:, min(k, spare) - 1] + ROUNDING
    for query, rows, farthest, limit in zip(queries, search.rows, search.away.max(1), last, strict=True):
        if farthest <= limit and spare < len(points):  # more may tie than were kept
            rows = np.flatnonzero(_distance(query[None], points)[0] <= limit)
        yield rows[rows >= 0]


def search_shard(table: pa.Table, k: int, relax: float) -> pa.Table:
    """The ``k`` nearest vectors of one shard for every query in the table."""
    asks, width = table["asks"].to_numpy(), table["width"][0].as_py()
    ids, raw = table["vec_id"].to_numpy(), matrix(table["embedding"], width)
    held = np.flatnonzero(~asks)
    held, asked = held[np.argsort(ids[held])], np.flatnonzero(asks)
    if not len(held) or not len(asked):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    # Equal vectors are one point of the tree; the smallest ids of each are enough for any query.
    _, first, which = np.unique(raw[held], axis=0, return_index=True, return_inverse=True)
    which = which.reshape(-1)
    order = np.argsort(which, kind="stable")
    starts = np.append(np.searchsorted(which[order], np.arange(len(first))), len(held))
    points = unit(raw[held[first]])
    out = [[], [], []]
    for query, rows in zip(asked, _nearest_points(points, unit(raw[asked]), k + 1, relax), strict=True):  # one more for the query itself
        found = np.concatenate([held[order[starts[p]:min(starts[p] + k + 1, starts[p + 1])]] for p in rows])
        found = found[ids[found] != ids[query]]
        score = _cosines(raw[found], np.broadcast_to(raw[query], (len(found), width)))
        best = np.lexsort((ids[found], -score))[:k]
        for column, values in zip(out, (np.full(len(best), ids[query]), ids[found[best]], score[best]), strict=True):
            column.append(values)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out), strict=True)))


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 5, relax: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each query by cosine.

    ``asks`` marks the rows that are queries; every row but the query itself is searched.
    Ranks begin at 1, ties go to the smaller vec_id. ``relax`` scales the distance within
    which the other side of a branch is still searched: 1 gives exact results, less is
    faster and may miss some. Vectors that are null or zero or hold null or non-finite
    components take no part, and vectors are only compared with those of their own length.
    Needs ``vec_id`` (unique) and ``embedding``.
    """
    rows = materialize(vectors.filter("vec_id is not null").select("vec_id", "embedding", F.coalesce(asks, F.lit(False)).alias("asks"))
                       .filter(usable(F.col("embedding"))).withColumn("width", F.size("embedding")))
    held, asked = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    shards, blocks = -(-held // SHARD) or 1, -(-asked // QUERIES) or 1
    own = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = (rows.select("vec_id", "embedding", "width", F.lit(False).alias("asks"), own(shards, 1).alias("shard"), every(blocks).alias("block"))
           .unionByName(rows.filter("asks").select("vec_id", "embedding", "width", "asks", every(shards).alias("shard"), own(blocks, 2).alias("block"))))
    found = met.groupBy("width", "shard", "block").applyInArrow(lambda table: search_shard(table, k, relax), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
