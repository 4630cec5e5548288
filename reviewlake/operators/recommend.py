"""Recommendation lists for all users at once.

- model lists: exact top-k by matrix-factorization score (blocked tile products),
  with each user's reviewed items masked unless they reviewed the whole catalog;
- content lists: sums of text similarity from a user's first liked products;
- hybrid lists: a weighted blend of the two over the union of their top lists;
- fallback lists: pseudo-random distinct items for users the model does not know,
  taken as a window of a seeded shuffle of the catalog (no per-user scan of it).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.hashing import HASH_LIMIT, seeded_hash, seeded_uniform
from reviewlake.functions.scoring import mf_logit, sigmoid
from reviewlake.operators.ordering import global_row_number, top_k
from reviewlake.operators.topk import TopKSpec, dense_topk

DRAWN_USERS = 500  # users whose drawn items a task holds at once


def catalog_items(items: DataFrame, clean: DataFrame) -> DataFrame:
    """Model items whose product key has at least one clean review."""
    keys = clean.where(F.col("asin").isNotNull()).select("asin").distinct()
    return items.join(keys, on="asin", how="left_semi")


def reviewed_items(users: DataFrame, catalog: DataFrame, clean: DataFrame) -> DataFrame:
    """(user_id, item_id) catalog items each model user reviewed (by their own
    reviewer key)."""
    pairs = clean.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()) \
        .select("reviewerID", "asin").distinct()
    return (pairs.join(catalog.select("asin", "item_id"), on="asin")
            .join(users.select("reviewerID", "user_id"), on="reviewerID")
            .select("user_id", "item_id").distinct())


def users_with_exclusions(users: DataFrame, seen: DataFrame, catalog_size: int) -> DataFrame:
    """Model users with ``exclude`` (their seen catalog items) and ``exhausted``
    (seen everything, so nothing is excluded). A user's seen set is bounded by
    the catalog size."""
    sets = seen.groupBy("user_id").agg(F.collect_set("item_id").alias("_seen"))
    joined = users.join(sets, on="user_id", how="left")
    exhausted = F.coalesce(F.size("_seen"), F.lit(0)) >= F.lit(catalog_size)
    return (joined.withColumn("exhausted", exhausted & F.lit(catalog_size > 0))
            .withColumn("exclude", F.when(F.col("exhausted") | F.col("_seen").isNull(),
                                          F.array().cast("array<bigint>")).otherwise(F.col("_seen")))
            .drop("_seen"))


def mf_top_k(users: DataFrame, items: DataFrame, k: int, global_bias: float, exclude: str | None = None) -> DataFrame:
    """(user_id, rank, item_id, score): the k best items per user by
    sigmoid(p.q + b_u + b_i + b), ties by item_id."""
    spec = TopKSpec(k=k, transform="sigmoid", offset=global_bias)
    return dense_topk(users, items.select("item_id", F.col("factors").alias("_ifactors"), F.col("bias").alias("_ibias")),
                      spec, query_key="user_id", query_vec="factors", query_bias="bias", cand_key="item_id",
                      cand_vec="_ifactors", cand_bias="_ibias", exclude=exclude)


def mf_scores(pairs: DataFrame, users: DataFrame, items: DataFrame, global_bias: float) -> DataFrame:
    """Score (user_id, item_id) pairs with the factor tables (row-wise, in the JVM)."""
    u = users.select("user_id", F.col("factors").alias("_p"), F.col("bias").alias("_bu"))
    i = items.select("item_id", F.col("factors").alias("_q"), F.col("bias").alias("_bi"))
    scored = pairs.join(u, on="user_id").join(i, on="item_id")
    score = sigmoid(mf_logit(F.col("_p"), F.col("_q"), F.col("_bu"), F.col("_bi"), F.lit(global_bias)))
    return scored.withColumn("score", score).drop("_p", "_q", "_bu", "_bi")


def first_liked(users: DataFrame, clean: DataFrame, seeds: int = 5, min_rating: float = 4.0) -> DataFrame:
    """(user_id, seed_rank, asin): product keys of each model user's first
    ``seeds`` clean reviews rated at least ``min_rating`` (repeats kept)."""
    liked = clean.where((F.col("overall") >= min_rating) & F.col("reviewerID").isNotNull()) \
        .select("reviewerID", "review_id", "asin")
    firsts = top_k(liked, ["reviewerID"], [F.col("review_id").asc()], seeds, rank_name="seed_rank")
    return firsts.join(users.select("reviewerID", "user_id"), on="reviewerID").select("user_id", "seed_rank", "asin")


def content_top_k(seeds: DataFrame, neighbours: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, item_id, score): items scored by summed similarity to the
    user's seeds' neighbours; neighbours without a model item are skipped."""
    nb = neighbours.select(F.col("asin").alias("_seed"), F.col("neighbor_asin"), "similarity")
    item_keys = items.select(F.col("asin").alias("neighbor_asin"), "item_id")
    scored = (seeds.join(nb, seeds["asin"] == nb["_seed"])
              .join(item_keys, on="neighbor_asin")
              # Rounded, as the last digits of a sum depend on the order of its parts.
              .groupBy("user_id", "item_id").agg(F.round(F.sum("similarity"), 9).alias("score")))
    return top_k(scored, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k) \
        .select("user_id", "rank", "item_id", "score")


def hybrid_top_k(ml: DataFrame, content: DataFrame, k: int, ml_weight: float = 0.7) -> DataFrame:
    """Blend ``w*ml + (1-w)*content`` over the union of both lists (missing side
    0, not normalized), top k per user, ties by item_id."""
    m = ml.select("user_id", "item_id", F.col("score").alias("_ml"))
    c = content.select("user_id", "item_id", F.col("score").alias("_ct"))
    both = m.join(c, on=["user_id", "item_id"], how="full_outer")
    score = F.lit(ml_weight) * F.coalesce("_ml", F.lit(0.0)) + F.lit(1 - ml_weight) * F.coalesce("_ct", F.lit(0.0))
    blended = both.select("user_id", "item_id", score.alias("score"))
    return top_k(blended, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k) \
        .select("user_id", "rank", "item_id", "score")


def shuffled_catalog(items: DataFrame, seed: int) -> DataFrame:
    """(pos, item_id): every item at a 0-based position of a seeded shuffle."""
    hashed = items.select("item_id").withColumn("_h", seeded_hash(seed, F.col("item_id")))
    numbered = global_row_number(hashed, ["_h", "item_id"], name="_rn", value_range=(0, HASH_LIMIT))
    return numbered.select((F.col("_rn") - 1).alias("pos"), "item_id")


def fallback_lists(user_ids: DataFrame, items: DataFrame, n: int, catalog_size: int, seed: int = 42) -> DataFrame:
    """(user_id, rank, item_id, score): min(n, catalog) distinct pseudo-random
    items per user with pseudo-random scores in [0, 1), ranked by score.

    Every user's items are drawn anew from places in one seeded shuffle of the catalog,
    so lists of different users have no more in common than chance gives them.
    """
    take = min(n, catalog_size)
    if take <= 0:
        return user_ids.select("user_id").where(F.lit(False)).select(
            "user_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("item_id"), F.lit(0.0).alias("score"))
    none_seen = user_ids.select("user_id", F.expr("cast(array() as array<bigint>)").alias("exclude"))
    drawn = draw_unseen(none_seen, catalog_size, take, seed)
    picked = drawn.join(shuffled_catalog(items, seed), F.col("place") == F.col("pos")).select("user_id", "item_id")
    scored = picked.withColumn("score", seeded_uniform(f"{seed}:score", F.col("user_id"), F.col("item_id")))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).select("user_id", "rank", "item_id", "score")


def draw_unseen(users: DataFrame, size: int, cap: int, seed: int) -> DataFrame:
    """(user_id, place): up to ``cap`` of the places 0..size-1 per user, without those in the
    user's array ``exclude``. The places come in a random order of which only as much is
    drawn as is needed, so the draw is uniform and never lists a user's whole catalog."""
    def draw(batches):
        # A user may get hundreds of rows, so a batch is answered in parts.
        for batch in (whole.iloc[start:start + DRAWN_USERS] for whole in batches for start in range(0, len(whole), DRAWN_USERS)):
            drawn = [np.zeros(0, np.int64)]
            for user, seen in zip(batch["user_id"], batch["exclude"], strict=True):
                rng = np.random.default_rng([seed, user % 2**63])
                places = rng.choice(size, min(size, cap + len(seen)), replace=False)
                drawn.append(places[~np.isin(places, seen)][:cap])
            yield pd.DataFrame({"user_id": np.repeat(batch["user_id"].to_numpy(), [len(d) for d in drawn[1:]]),
                                "place": np.concatenate(drawn)})

    return users.select("user_id", "exclude").mapInPandas(draw, "user_id long, place long")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and product of (source, rating_id, user_id, reviewerID, item_id, asin,
    rating, rated_at): the newest rating, logged ones before reviews, and their number."""
    pair = ["user_id", "reviewerID", "item_id", "asin"]
    newest = F.max_by(F.struct("rating", "source"), F.struct(F.col("source") == "interaction", "rated_at", "rating_id"))
    return (ratings.groupBy(*pair).agg(newest.alias("newest"), F.count(F.lit(1)).alias("ratings"))
            .select(*pair, "newest.*", "ratings", (F.col("newest.rating") >= 4).cast("int").alias("is_positive")))
