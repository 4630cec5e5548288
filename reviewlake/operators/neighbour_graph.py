"""Approximate nearest neighbours of all vectors without comparing all pairs.

Random planes cut the vectors into leaves of equal size, several times in different ways,
and vectors are compared within each leaf. The neighbour lists found that way form a graph,
which is refined in rounds: the neighbours of a vector are likely neighbours of each other,
so they are compared too (Dong, Moses and Li, 2011). The work grows in proportion to the
number of vectors; up to one leaf of them the result is exact.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.workers import ship_by_value
from reviewlake.operators.ordering import global_row_number, top_k
from reviewlake.session import materialize

ship_by_value(sys.modules[__name__])

SAMPLE = 4000  # vectors that the planes are drawn from
CHUNK = 64  # neighbours of one vector that are compared with each other at once
LINKS = "id long, other long, similarity double"


def _matrix(lists: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _compare(k: int, compared: Accumulator | None) -> Callable[[pa.Table], pa.Table]:
    """The k best partners of every vector within a group, if better than the worst it has."""
    def run(table: pa.Table) -> pa.Table:
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"], len(table))
        if compared is not None:
            compared.add(len(ids) * (len(ids) - 1) // 2)
        similar = vectors @ vectors.T
        np.fill_diagonal(similar, -np.inf)
        best = np.argsort(-similar, axis=1, kind="stable")[:, :min(k, len(ids) - 1)]
        score = np.take_along_axis(similar, best, 1)
        row, place = np.nonzero(score > table["worst"].to_numpy()[:, None])
        return pa.table({"id": ids[row], "other": ids[best[row, place]], "similarity": score[row, place]})

    return run


def _planes(points: DataFrame, trees: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions between sampled vectors and the medians of the sample along them."""
    sample = points.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"]
    vectors = _matrix(sample, len(sample))
    a, b = np.random.default_rng(9).integers(0, len(vectors), (2, trees * levels))
    directions = (vectors[a] - vectors[b]).T
    return directions, np.median(vectors @ directions, axis=0)


def _leaves(points: DataFrame, size: int, leaf: int, trees: int) -> DataFrame:
    """(tree, leaf, id): every vector's leaf in every tree."""
    count = max(size // leaf, 1)
    if count == 1:
        return points.select(F.lit(0).alias("tree"), F.lit(0).cast("long").alias("leaf"), "id")
    levels = math.ceil(math.log2(count)) + 2
    directions, medians = _planes(points, trees, levels)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = (_matrix(batch["vector"], len(batch)) @ directions > medians).reshape(len(batch), trees, levels)
            code = above @ 2.0 ** -np.arange(1, levels + 1)
            yield pa.record_batch({"id": batch["id"].take(np.repeat(np.arange(len(batch)), trees)),
                                   "tree": pa.array(np.tile(np.arange(trees), len(batch)), pa.int32()), "code": code.reshape(-1)})

    # Vectors with one code are spread at random, so that many equal ones fill several leaves.
    placed = points.select("id", "vector").mapInArrow(codes, "id long, tree int, code double")
    finer = F.col("code") + F.pmod(F.xxhash64("id", "tree"), F.lit(2**20)) / F.lit(2.0 ** (20 + levels))
    numbered = global_row_number(materialize(placed.withColumn("code", finer)), ["code", "id"], name="place", partition_by=["tree"], bounds="quantile")
    return numbered.select("tree", F.floor((F.col("place") - 1) * count / size).alias("leaf"), "id")


def _best(links: DataFrame, k: int) -> DataFrame:
    unique = links.groupBy("id", "other").agg(F.max("similarity").alias("similarity"))
    return materialize(top_k(unique, ["id"], [F.desc("similarity"), F.col("other")], k))


def _gatherings(graph: DataFrame, k: int) -> DataFrame:
    """(hub, chunk, id, worst): every vector with those that it lists and that list it.

    Vectors on very many lists meet them in chunks. ``worst`` is the lowest similarity on a
    vector's full list.
    """
    lists = graph.select(F.col("id").alias("hub"), F.col("other").alias("member"))
    listed = graph.select(F.col("other").alias("hub"), F.col("id").alias("member"))
    around = lists.unionByName(listed).distinct()
    sizes = around.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    dealt = around.join(sizes, on="hub").select("hub", F.pmod(F.xxhash64("member", "hub"), F.col("chunks")).alias("chunk"), F.col("member").alias("id"))
    itself = sizes.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), F.col("hub").alias("id"))
    worst = graph.groupBy("id").agg(F.when(F.count("*") >= k, F.min("similarity")).otherwise(F.lit(float("-inf"))).alias("worst"))
    return dealt.unionByName(itself).join(worst, on="id")


def nearest_graph(vectors: DataFrame, k: int, key: str = "asin", leaf: int = 1000, trees: int = 4, rounds: int = 2,
                  compared: Accumulator | None = None) -> DataFrame:
    """(key, rank, neighbor_key, similarity): about the k most similar other vectors of each.

    Similarity is the dot product of the column ``vector``, exact for the pairs returned.
    Leaves hold at least ``leaf`` vectors. ``compared`` counts the pairs that were compared.
    """
    points = materialize(vectors.select(key, "vector").withColumn("id", F.monotonically_increasing_id()))
    size = points.count()
    small = points.select("id", "vector")
    groups = _leaves(small, size, leaf, trees).join(small, on="id").withColumn("worst", F.lit(float("-inf")))
    graph = _best(groups.groupBy("tree", "leaf").applyInArrow(_compare(k, compared), LINKS), k)
    for _ in range(rounds if size >= 2 * leaf else 0):
        found = _gatherings(graph, k).join(small, on="id").groupBy("hub", "chunk").applyInArrow(_compare(k, compared), LINKS)
        graph = _best(graph.select("id", "other", "similarity").unionByName(found), k)
    names = points.select("id", F.col(key))
    others = points.select(F.col("id").alias("other"), F.col(key).alias(f"neighbor_{key}"))
    return graph.join(names, on="id").join(others, on="other").select(key, "rank", f"neighbor_{key}", "similarity")
