"""Micro-batch jobs driven by the interaction stream: recommendation refresh and
online factor updates.

Both run in ``foreachBatch``, which is at-least-once: every output is keyed by
the batch id and overwritten on replay, then committed with a marker, so a
restarted batch rewrites the same version and readers only see committed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.scoring import dot, sigmoid
from reviewlake.streaming.interactions import committed_rows

UPDATE_EPSILON = 1e-8


def latest_per_key(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """Rows of the newest committed version holding each key."""
    parts = committed_rows(spark, table)
    if parts is None:
        raise FileNotFoundError(f"no committed version under {table}")
    newest = parts.groupBy(*key).agg(F.max("version").alias("version"))
    return parts.join(newest, on=[*key, "version"])


def sign_step(params: DataFrame, grads: DataFrame, key: str, lr: float) -> DataFrame:
    """theta - lr * g / (|g| + eps) elementwise on factors and bias, for the keys
    with a gradient (Adam's first step from a fresh state)."""
    def step(theta, g):
        return theta - F.lit(lr) * g / (F.abs(g) + F.lit(UPDATE_EPSILON))
    joined = params.join(grads, on=key)
    return joined.select(
        key,
        F.zip_with("factors", "g_factors", lambda t, g: step(t.cast("double"), g).cast("float")).alias("factors"),
        step(F.col("bias"), F.col("g_bias")).alias("bias"))


def mf_gradients(events: DataFrame, users: DataFrame, items: DataFrame, global_bias: float
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-user and per-item gradients of the summed logistic loss over labelled
    events (user_id, item_id, label), and each event's loss before the step."""
    u = users.select("user_id", F.col("factors").alias("_p"), F.col("bias").alias("_bu"))
    i = items.select("item_id", F.col("factors").alias("_q"), F.col("bias").alias("_bi"))
    e = events.join(u, on="user_id").join(i, on="item_id")
    logit = dot(F.col("_p"), F.col("_q")) + F.col("_bu") + F.col("_bi") + F.lit(global_bias)
    e = e.withColumn("_s", sigmoid(logit)).withColumn("_err", F.col("_s") - F.col("label"))
    loss = e.select("user_id", "item_id", "label", (-(F.col("label") * F.log(F.greatest(F.col("_s"), F.lit(1e-12)))
                     + (1 - F.col("label")) * F.log(F.greatest(1 - F.col("_s"), F.lit(1e-12))))).alias("loss"))

    def summed(key, other):
        exploded = e.select(key, "_err", F.posexplode(other).alias("_pos", "_v"))
        per_pos = exploded.groupBy(key, "_pos").agg(F.sum(F.col("_err") * F.col("_v")).alias("_g"))
        vec = per_pos.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_pos", "_g"))).alias("_gs")) \
            .select(key, F.transform("_gs", lambda s: s["_g"]).alias("g_factors"))
        bias = e.groupBy(key).agg(F.sum("_err").alias("g_bias"))
        return vec.join(bias, on=key)

    return summed("user_id", "_q"), summed("item_id", "_p"), loss
