"""Exact top-k by dot product between two vector tables, in blocks.

Queries and candidates are hashed into blocks. Every (query block, candidate
block) pair meets once in a ``cogroup``; its task multiplies the two blocks with
NumPy, masks excluded pairs and keeps a local top-k per query. When candidates
span several blocks, the partial lists (k per query per block) are merged with a
per-query window limit. Candidate blocks are ordered by vector length: a query is scored
against the first one, and then only against blocks that a bound does not rule
out. No cross join is planned and no all-pairs table is materialized: data moved is about (queries x candidate blocks + candidates x
query blocks) rows, and each task holds two blocks. Blocks default to 65,536 vectors
of 64 numbers, or fewer longer ones, and a tile is scored in chunks of
``QUERY_CHUNK`` queries to bound task memory.

Within a tile, all candidates that may count are scored in single precision, and those
near a query's k best once more in double precision, so lists and scores are exact.

Scores are ``transform(q.v + q_bias + c_bias + offset)``; ties are broken by the
candidate key ascending, and ranking may use scores rounded to fixed places.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.workers import ship_by_value
from reviewlake.operators.ordering import global_row_number
from reviewlake.session import materialize

# Tile functions run in Python workers, which need not have this package.
ship_by_value(sys.modules[__name__])


# Queries scored at once inside a tile.
QUERY_CHUNK = 128
# The same where every pair may be returned: a chunk's rows are handed on before the next is scored.
PAIR_CHUNK = 32
# Numbers in the vectors of one block, where few pairs are returned: 32 MB.
BLOCK_NUMBERS = 4_194_304
# Candidates that a chunk of queries is scored against at once, from the longest vectors down.
CANDIDATE_PART = 4096


@dataclass(frozen=True)
class TopKSpec:
    k: int | None                   # None keeps every candidate with a positive score
    transform: str = "identity"     # "identity" or "sigmoid"
    offset: float = 0.0             # added to every logit (a global bias)
    round_places: int | None = None  # rank (and report) scores rounded to these places
    exclude_self: bool = False      # skip candidates whose key equals the query key
    min_score: float | None = None  # keep only scores strictly above this (with k=None)
    upper_only: bool = False        # with exclude_self: keep only candidate key > query key
    dtype: str = "float64"          # "float32" trades exactness (about 1e-7) for speed
    pair_score: Callable | None = None  # scores query x candidate vectors instead of their dot products


def _stack(col: pd.Series, dim: int, dtype) -> np.ndarray:
    if len(col) == 0:
        return np.zeros((0, dim), dtype=dtype)
    return np.stack([np.asarray(v, dtype=dtype) for v in col.to_numpy()])


def _tile_fn(spec: TopKSpec, dim: int, has_qbias: bool, has_cbias: bool, has_exclude: bool,
             out_columns: list[str]):
    dtype = np.float32 if spec.dtype == "float32" else np.float64

    def tile(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or cpdf.empty:
            return pd.DataFrame({"_qkey": qpdf["_qkey"].iloc[:0], "_rank": pd.Series([], dtype="int32"),
                                 "_ckey": cpdf["_ckey"].iloc[:0], "_score": pd.Series([], dtype="float64")})
        return pd.concat((chunks if spec.pair_score else best)(qpdf, cpdf, QUERY_CHUNK), ignore_index=True)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        q, c = (rows[rows["_asks"] == asks].rename(columns=lambda name: side + name[1:])
                for asks, side in ((True, "_q"), (False, "_c")))
        if len(q) and len(c):
            yield from chunks(q.rename(columns={"_qexclude": "_exclude"}), c, PAIR_CHUNK)

    def chunks(qpdf: pd.DataFrame, cpdf: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
        cpdf = cpdf.sort_values("_ckey", kind="stable").reset_index(drop=True)
        c = _stack(cpdf["_cvec"], dim, dtype)
        cbias = cpdf["_cbias"].to_numpy(dtype=np.float64) if has_cbias else None
        ckeys = cpdf["_ckey"].to_numpy()
        index = {key: j for j, key in enumerate(ckeys.tolist())} if has_exclude else None
        places = places_of(ckeys) if spec.exclude_self else None
        for start in range(0, len(qpdf), size):
            yield _chunk(qpdf.iloc[start:start + size], c, cbias, ckeys, index, places)[out_columns]

    def places_of(ckeys: np.ndarray) -> pd.DataFrame:
        """First and last place of every key among sorted keys."""
        return pd.DataFrame({"key": ckeys, "place": np.arange(len(ckeys))}).groupby("key", dropna=False)["place"].agg(["min", "max"])

    def final(s: np.ndarray) -> np.ndarray:
        if spec.transform == "sigmoid":
            s = 1.0 / (1.0 + np.exp(-s))
        return s if spec.round_places is None else np.round(s, spec.round_places)

    def kth_of_groups(s: np.ndarray, k: int) -> np.ndarray:
        """Per query, a value that at least k candidates reach: the k-th best of the maxima of
        groups of candidates, which are far fewer than all scores."""
        run = max(1, min(64, s.shape[1] // (4 * k)))
        most = s[:, :s.shape[1] // run * run].reshape(len(s), run, -1).max(axis=1)
        return np.partition(most, most.shape[1] - k, axis=1)[:, most.shape[1] - k]

    def tying(score: np.ndarray) -> np.ndarray:
        """The sum of product and biases that a candidate needs to tie with a score."""
        unit = 0.0 if spec.round_places is None else 1.01 * 10.0 ** -spec.round_places
        if spec.transform != "sigmoid":
            return score - unit
        with np.errstate(divide="ignore"):
            low = np.maximum(score * (1 - 1e-12) - unit, 0.0)
            return np.log(low) - np.log1p(-low)

    def within_reach(s: np.ndarray, k: int) -> np.ndarray:
        """Per query, a value that the k best candidates and all that tie with them reach."""
        least = kth_of_groups(s, k)
        if spec.transform != "sigmoid":
            return tying(least)
        with np.errstate(over="ignore"):
            return tying(1.0 / (1.0 + np.exp(-least)))

    def best(qpdf: pd.DataFrame, cpdf: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
        """The k best of all candidates, scored as far as they may count."""
        cpdf = cpdf.sort_values("_ckey", kind="stable").reset_index(drop=True)
        ckeys, qkeys = cpdf["_ckey"].to_numpy(), qpdf["_qkey"].to_numpy()
        # Biases are two more dimensions.
        c = np.column_stack([_stack(cpdf["_cvec"], dim, dtype), cpdf["_cbias"] if has_cbias else np.zeros(len(cpdf)), np.ones(len(cpdf))]) \
            .astype(np.float64, copy=False)
        q = np.column_stack([_stack(qpdf["_qvec"], dim, dtype), np.ones(len(qpdf)),
                             (qpdf["_qbias"].to_numpy(dtype=np.float64) if has_qbias else np.zeros(len(qpdf))) + spec.offset]).astype(np.float64, copy=False)
        if not max(np.abs(c).max(), np.abs(q).max()) < 1e15:  # beyond single precision, or not a number
            yield from chunks(qpdf, cpdf, size)
            return
        length = np.linalg.norm(c[:, :dim], axis=1)
        by_length = np.argsort(-length, kind="stable")
        place = np.argsort(by_length)
        c, length = c[by_length], length[by_length]
        offered = (c, c.astype(np.float32), length, np.maximum.accumulate(c[::-1, dim])[::-1], by_length)
        index = {key: place[j] for j, key in enumerate(ckeys.tolist())} if has_exclude else {}
        own = places_of(ckeys).reindex(qkeys).to_numpy() if spec.exclude_self else None
        reached = tying(qpdf["_kth"].to_numpy(dtype=np.float64)) if "_kth" in qpdf else np.full(len(q), -np.inf)
        for start in range(0, len(q), size):
            part = slice(start, start + size)
            barred = [[] for _ in qkeys[part]]
            if has_exclude:
                barred = [[index[e] for e in ex.tolist() if e in index] if ex is not None else [] for ex in qpdf["_exclude"].iloc[part]]
            if spec.exclude_self:
                barred = [b + place[int(first):int(last) + 1].tolist() if first == first else b
                          for b, (first, last) in zip(barred, own[part], strict=True)]
            qi, ci, score = _best_of(q[part], np.nan_to_num(reached[part], nan=-np.inf, neginf=-np.inf), barred, *offered)
            ranks = np.arange(len(qi)) - np.searchsorted(qi, qi) + 1
            yield pd.DataFrame({"_qkey": qkeys[part][qi], "_rank": ranks.astype(np.int32), "_ckey": ckeys[ci], "_score": score})[out_columns]

    def _best_of(q, reached, barred, c, single, length, most_bias, by_length) -> list[np.ndarray]:
        """(query, candidate, score) of the k best per query, best first. ``reached`` is what a
        candidate must reach to count; it rises with every part of the candidates."""
        q_length, q_single = np.linalg.norm(q[:, :dim], axis=1), q.astype(np.float32)
        barred_q, barred_c = np.repeat(np.arange(len(q)), [len(b) for b in barred]), np.array([p for b in barred for p in b], dtype=np.int64)
        widest_bias = np.abs(c[:, dim]).max()
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for low in range(0, len(c), CANDIDATE_PART):
            high = min(low + CANDIDATE_PART, len(c))
            reach = q_length * length[low]
            # What single precision may take from or add to a sum.
            error = (dim + 8) * 1.2e-7 * (reach + np.abs(q[:, dim + 1]) + widest_bias) + 1e-30
            live = np.flatnonzero(reach + q[:, dim + 1] + most_bias[low] + error >= reached)
            if not len(live):
                break  # later candidates are shorter and have no larger bias
            s = q_single[live] @ single[low:high].T
            within = (barred_c >= low) & (barred_c < high) & np.isin(barred_q, live)
            s[np.searchsorted(live, barred_q[within]), barred_c[within] - low] = -np.inf
            hits = s >= (reached - 2 * error)[live].astype(np.float32)[:, None]
            if high - low >= spec.k and np.count_nonzero(hits) > 4 * spec.k * len(live):
                least = kth_of_groups(s, spec.k) - error[live]
                with np.errstate(over="ignore"):
                    least = tying(1.0 / (1.0 + np.exp(-least)) if spec.transform == "sigmoid" else least)
                hits = s >= (np.maximum(least, reached[live]) - 2 * error[live]).astype(np.float32)[:, None]
            qi, ci = np.divmod(np.flatnonzero(hits), high - low)
            counts = s[qi, ci] > -np.inf
            qi, ci = live[qi[counts]], ci[counts] + low
            if not len(qi):
                continue
            exact = np.concatenate([np.einsum("ij,ij->i", q[qi[i:i + 16_384]], c[ci[i:i + 16_384]]) for i in range(0, len(qi), 16_384)])
            found = [np.concatenate(both) for both in zip(found, (qi, by_length[ci], final(exact)), strict=True)]
            order = np.lexsort((found[1], -found[2], found[0]))
            qi = found[0][order]
            rank = np.arange(len(qi)) - np.searchsorted(qi, qi)
            found = [column[order[rank < spec.k]] for column in found]
            last = rank[rank < spec.k] == spec.k - 1
            reached[found[0][last]] = np.maximum(reached[found[0][last]], tying(found[2][last]))
        return found

    def _chunk(qpdf, c, cbias, ckeys, index, places) -> pd.DataFrame:
        q = _stack(qpdf["_qvec"], dim, dtype)
        s = spec.pair_score(q, c) if spec.pair_score else (q @ c.T).astype(np.float64, copy=False)
        if has_qbias:
            s += qpdf["_qbias"].to_numpy(dtype=np.float64)[:, None]
        if cbias is not None:
            s += cbias[None, :]
        s += spec.offset
        qkeys = qpdf["_qkey"].to_numpy()
        valid = np.ones(s.shape, dtype=bool)
        if spec.exclude_self:
            # Candidates are in key order, so those with a query's own key stand together.
            own = places.reindex(qkeys)
            for i, (low, high) in enumerate(zip(own["min"], own["max"], strict=True)):
                if low == low:
                    valid[i, int(low):int(high) + 1] = False
            if spec.upper_only:
                valid &= np.arange(len(ckeys)) >= np.searchsorted(ckeys, qkeys, side="right")[:, None]
        if index is not None:
            for i, ex in enumerate(qpdf["_exclude"].to_numpy()):
                if ex is None or len(ex) == 0:
                    continue
                cols = [index[e] for e in ex.tolist() if e in index]
                if cols:
                    valid[i, cols] = False
        if spec.k is None:
            s = final(s)
            keep = valid & (s > (spec.min_score if spec.min_score is not None else -np.inf))
            qi, ci = np.nonzero(keep)
            return pd.DataFrame({"_qkey": qkeys[qi], "_rank": np.zeros(len(qi), dtype=np.int32),
                                 "_ckey": ckeys[ci], "_score": s[qi, ci]})
        if spec.transform == "sigmoid":
            np.maximum(s, -np.finfo(np.float64).max, out=s)  # leaves -inf to those that don't count
        np.copyto(s, -np.inf, where=~valid | np.isnan(s))
        k = min(spec.k, s.shape[1])
        qi, ci = np.nonzero((s >= within_reach(s, k)[:, None]) & (s > -np.inf))
        score = final(s[qi, ci])
        order = np.lexsort((ci, -score, qi))
        qi, ci, score = qi[order], ci[order], score[order]
        ranks = np.arange(len(qi)) - np.searchsorted(qi, qi) + 1
        ok = (ranks <= k) & np.isfinite(score)
        return pd.DataFrame({"_qkey": qkeys[qi[ok]], "_rank": ranks[ok].astype(np.int32), "_ckey": ckeys[ci[ok]],
                             "_score": score[ok]})

    return pairs if spec.k is None else tile


def dense_topk(queries: DataFrame, candidates: DataFrame, spec: TopKSpec, *, query_key: str, query_vec: str,
               cand_key: str, cand_vec: str, query_bias: str | None = None, cand_bias: str | None = None,
               exclude: str | None = None, dim: int | None = None, block_rows: int | None = None,
               query_blocks: int | None = None) -> DataFrame:
    """Top ``spec.k`` candidates per query by (transformed) dot product.

    Returns ``(query_key, rank, cand_key, score)``. ``exclude`` names an array
    column of candidate keys to skip for that query. With ``spec.k=None`` every
    valid pair with score above ``spec.min_score`` is returned (rank 0).
    """
    spark = queries.sparkSession
    if dim is None:
        first = candidates.select(F.size(cand_vec).alias("d")).first()
        dim = int(first["d"]) if first else 0
    if block_rows is None:
        block_rows = 16_384 if spec.k is None or spec.pair_score else max(16_384, BLOCK_NUMBERS // max(dim, 1))
    n_cand = candidates.count()
    n_query = queries.count()
    if n_cand == 0 or n_query == 0:
        return _empty_result(spark, queries, candidates, query_key, cand_key)
    cand_blocks = max(1, math.ceil(n_cand / block_rows))
    if query_blocks is None:
        query_blocks = max(spark.sparkContext.defaultParallelism, math.ceil(n_query / block_rows))
    qcols = [F.col(query_key).alias("_qkey"), F.col(query_vec).alias("_qvec")]
    if query_bias:
        qcols.append(F.col(query_bias).cast("double").alias("_qbias"))
    if exclude:
        qcols.append(F.col(exclude).alias("_exclude"))
    ccols = [F.col(cand_key).alias("_ckey"), F.col(cand_vec).alias("_cvec")]
    if cand_bias:
        ccols.append(F.col(cand_bias).cast("double").alias("_cbias"))
    q = queries.select(*qcols).withColumn("_qb", F.pmod(F.xxhash64("_qkey"), F.lit(query_blocks)))
    c = candidates.select(*ccols)
    qkey_type = queries.schema[query_key].dataType
    ckey_type = candidates.schema[cand_key].dataType
    out_schema = T.StructType([T.StructField("_qkey", qkey_type), T.StructField("_rank", T.IntegerType()),
                               T.StructField("_ckey", ckey_type), T.StructField("_score", T.DoubleType())])
    fn = _tile_fn(spec, dim, bool(query_bias), bool(cand_bias), bool(exclude), out_schema.names)

    def tiles(asked: DataFrame, offered: DataFrame) -> DataFrame:
        copies = offered.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<bigint>")))
        if spec.k is None:
            # One stream of both sides, so that a task hands on its pairs in parts.
            both = [side.withColumnsRenamed({f"_{letter}{name}": f"_{name}" for name in ("key", "vec", "bias")}).withColumn("_asks", F.lit(letter == "q"))
                    for letter, side in (("q", asked), ("c", copies))]
            return both[0].unionByName(both[1], allowMissingColumns=True).groupBy("_qb", "_cb").applyInPandas(fn, out_schema)
        return asked.groupBy("_qb", "_cb").cogroup(copies.groupBy("_qb", "_cb")).applyInPandas(fn, out_schema)

    if cand_blocks == 1:
        found = tiles(q.withColumn("_cb", F.lit(0).cast("bigint")), c.withColumn("_cb", F.lit(0).cast("bigint")))
    elif spec.k is None or spec.pair_score:
        found = tiles(q.withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(cand_blocks - 1)).cast("array<bigint>"))),
                      c.withColumn("_cb", F.pmod(F.xxhash64("_ckey"), F.lit(cand_blocks))))
    else:
        # The longest vectors come first; of the other blocks, a query only sees those that may beat what it has.
        c = blocks_by_length(c, block_rows)
        first = materialize(tiles(q.withColumn("_cb", F.lit(0).cast("bigint")), c.where("_cb = 0")))
        found = first.unionByName(tiles(blocks_to_search(q, c, first, spec), c.where("_cb > 0")))
    if spec.k is not None and cand_blocks > 1:
        w = Window.partitionBy("_qkey").orderBy(F.col("_score").desc(), F.col("_ckey").asc())
        found = found.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= spec.k)
    return found.select(F.col("_qkey").alias(query_key), F.col("_rank").cast("int").alias("rank"),
                        F.col("_ckey").alias(cand_key), F.col("_score").alias("score"))


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def blocks_by_length(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Candidates with the length of their vector and the block ``_cb``, block 0 holding the longest."""
    measured = materialize(candidates.withColumn("_len", _length("_cvec")).withColumn("_short", -F.col("_len")))
    numbered = global_row_number(measured, ["_short", "_ckey"], name="_place", bounds="quantile")
    return materialize(numbered.withColumn("_cb", F.floor((F.col("_place") - 1) / block_rows)).drop("_short", "_place"))


def blocks_to_search(queries: DataFrame, candidates: DataFrame, first: DataFrame, spec: TopKSpec) -> DataFrame:
    """Queries with every further block ``_cb`` that may hold one of their top k.

    No dot product exceeds the product of the lengths, so a block whose longest vector and
    largest bias can't reach a query's k-th score so far, ``_kth``, is left out.
    """
    bias = {name: F.col(name) if name in table.columns else F.lit(0.0) for name, table in (("_qbias", queries), ("_cbias", candidates))}
    bounds = candidates.where("_cb > 0").groupBy("_cb").agg(F.max("_len").alias("_len"), F.max(bias["_cbias"]).alias("_most"))
    reached = first.groupBy("_qkey").agg(F.when(F.count("*") >= spec.k, F.min("_score")).alias("_kth"))
    blocks = F.explode(F.sequence(F.lit(1).cast("bigint"), bounds.select(F.max("_cb")).scalar()))
    logit = _length("_qvec") * F.col("_len") + bias["_qbias"] + F.col("_most") + F.lit(spec.offset)
    highest = F.when(logit > -700, 1 / (1 + F.exp(-logit))).otherwise(0.0) if spec.transform == "sigmoid" else logit
    # What rounding may add to a score: that of the result, and that of single or double precision.
    spare = (10.0 ** -spec.round_places if spec.round_places is not None else 0.0) + F.abs(logit) * (1e-5 if spec.dtype == "float32" else 1e-12) + 1e-12
    return (queries.join(reached, on="_qkey", how="left").withColumn("_cb", blocks).join(F.broadcast(bounds), on="_cb")
            .where(F.col("_kth").isNull() | (highest + spare >= F.col("_kth"))).select("_cb", *queries.columns, "_kth"))


def _empty_result(spark, queries, candidates, query_key, cand_key) -> DataFrame:
    schema = T.StructType([T.StructField(query_key, queries.schema[query_key].dataType),
                           T.StructField("rank", T.IntegerType()),
                           T.StructField(cand_key, candidates.schema[cand_key].dataType),
                           T.StructField("score", T.DoubleType())])
    return spark.createDataFrame([], schema)
