"""Evaluation of scored predictions ``(group..., key, label, score)``.

All metrics are grouped (by model, typically) and computed with aggregates and
bucketed prefix sums, so no metric gathers a model's rows into one task. A row is
predicted positive when ``score > threshold`` (strictly, 0.5 by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.ordering import running_totals
from reviewlake.operators.quantiles import exact_quantiles
from reviewlake.session import materialize

# Scores are ordered by their negation; for scores in [0, 1] that lies in [-1, 0].
# The range only sizes the order-preserving buckets, so other scores stay correct.
SCORE_ORDER_RANGE = (-1.0, 0.0)


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion_counts(preds: DataFrame, group: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn and row count per group."""
    predicted = F.col("score") > threshold
    positive = F.col("label") == 1
    return preds.groupBy(*group).agg(
        F.count_if(predicted & positive).alias("tp"),
        F.count_if(predicted & ~positive).alias("fp"),
        F.count_if(~predicted & ~positive).alias("tn"),
        F.count_if(~predicted & positive).alias("fn"),
        F.count(F.lit(1)).alias("rows"),
    )


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from ``confusion_counts``; 0 on a zero
    denominator."""
    p = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (counts.withColumn("accuracy", _safe_ratio(F.col("tp") + F.col("tn"), F.col("rows")))
            .withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", _f1(F.col("precision"), F.col("recall"))))


def score_counts(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return preds.groupBy(*group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))


def threshold_curve(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and distinct score t: tp(t) and fp(t), the positives and
    negatives scoring at least t, plus the group totals P and N."""
    counts = score_counts(preds, group).withColumn("_desc", -F.col("score"))
    cum = running_totals(counts, ["_desc"], {"tp": "pos", "fp": "neg"}, partition_by=group,
                         value_range=SCORE_ORDER_RANGE)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(F.broadcast(totals), on=list(group)).drop("_desc")


def roc_auc(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact area under the ROC curve per group (ties count half); null when a
    class is absent."""
    curve = threshold_curve(preds, group)
    # For score s: negatives strictly below s = N - fp(s); equal ones count half.
    wins = F.col("pos").cast("double") * (F.col("N") - F.col("fp") + F.lit(0.5) * F.col("neg"))
    return curve.groupBy(*group).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0),
               F.sum(wins) / (F.first("P").cast("double") * F.first("N"))).alias("auc"))


def roc_curve(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    curve = threshold_curve(preds, group)
    return curve.select(*group, F.col("score").alias("threshold"),
                        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))


def precision_recall_curve(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Precision and recall at every distinct threshold, and average precision
    = sum over thresholds (descending) of (recall step) * precision."""
    curve = threshold_curve(preds, group)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("P") > 0, F.col("tp") / F.col("P"))
    pts = curve.select(*group, F.col("score").alias("threshold"), precision.alias("precision"),
                       recall.alias("recall"), F.col("pos"), F.col("P"))
    ap = pts.groupBy(*group).agg(
        F.when(F.first("P") > 0, F.sum(F.col("pos") / F.col("P") * F.col("precision"))).alias("average_precision"))
    return pts.join(F.broadcast(ap), on=list(group)).select(*group, "threshold", "precision", "recall",
                                                            "average_precision")


def log_loss(preds: DataFrame, group: Sequence[str], floor: float = -100.0) -> DataFrame:
    """Mean binary cross-entropy with each log clipped at ``floor``."""
    def clipped_log(x):
        return F.greatest(F.coalesce(F.log(x), F.lit(floor)), F.lit(floor))
    y = F.col("label").cast("double")
    loss = -(y * clipped_log(F.col("score")) + (F.lit(1.0) - y) * clipped_log(F.lit(1.0) - F.col("score")))
    return preds.groupBy(*group).agg(F.avg(loss).alias("log_loss"))


def ranked(preds: DataFrame, group: Sequence[str], key: str = "review_id") -> DataFrame:
    """Rows numbered per group by score descending, ties by ``key`` ascending,
    with the running count of positives."""
    columns = list(dict.fromkeys([*group, "label", "score", key]))
    flagged = preds.select(*columns).withColumn("_desc", -F.col("score")).withColumn("_one", F.lit(1).cast("long")) \
        .withColumn("_pos", (F.col("label") == 1).cast("long"))
    cum = running_totals(flagged, ["_desc", key], {"rank": "_one", "cum_pos": "_pos"}, partition_by=group, bounds="rows")
    return cum.drop("_desc", "_one", "_pos")


def ranking_metrics(preds: DataFrame, group: Sequence[str], ks: Sequence[int] = (5, 10, 20),
                    key: str = "review_id") -> DataFrame:
    """Global precision and recall at each k (divided by k even with fewer rows)
    and mean average precision (0 without positives), per group."""
    r = ranked(preds, group, key)
    positives = F.count_if(F.col("label") == 1)
    aggs = []
    for k in ks:
        hits = F.count_if((F.col("rank") <= k) & (F.col("label") == 1))
        aggs.append((hits / F.lit(float(k))).alias(f"precision_at_{k}"))
        aggs.append(F.when(positives > 0, hits / positives).otherwise(F.lit(0.0)).alias(f"recall_at_{k}"))
    ap_terms = F.sum(F.when(F.col("label") == 1, F.col("cum_pos") / F.col("rank")))
    aggs.append(F.when(positives > 0, ap_terms / positives).otherwise(F.lit(0.0)).alias("map"))
    return r.groupBy(*group).agg(*aggs)


HEADLINE_METRICS = ["accuracy", "precision", "recall", "f1", "auc", "precision_at_5", "recall_at_5",
                    "precision_at_10", "recall_at_10", "precision_at_20", "recall_at_20", "map"]


def headline_metrics(preds: DataFrame, group: Sequence[str], key: str = "review_id") -> DataFrame:
    """The twelve headline metrics per group."""
    group = list(group)
    cls = classification_metrics(confusion_counts(preds, group))
    out = cls.join(roc_auc(preds, group), on=group).join(ranking_metrics(preds, group, key=key), on=group)
    return out.select(*group, *HEADLINE_METRICS)


def confusion_matrix(preds: DataFrame, group: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """The four (label, predicted) cells per group, all present, with percent of
    the group's rows."""
    group = list(group)
    cells = preds.groupBy(*group, F.col("label").alias("label"),
                          (F.col("score") > threshold).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    spine = preds.select(*group).distinct().select(*group, F.explode(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted")) for a in (0, 1) for b in (0, 1)
    ])).alias("c")).select(*group, "c.label", "c.predicted")
    joined = spine.join(cells, on=[*group, "label", "predicted"], how="left").fillna(0, subset=["n"])
    total = F.sum("n").over(Window.partitionBy(*group))
    return joined.select(*group, F.col("label").cast("int"), F.col("predicted").cast("int"),
                         F.col("n").cast("bigint").alias("rows"), (F.lit(100.0) * F.col("n") / total).alias("percent"))


def classification_report(preds: DataFrame, group: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted
    averages and the accuracy row."""
    group = list(group)
    c = confusion_counts(preds, group, threshold)
    p1 = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r1 = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0 = _safe_ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    r0 = _safe_ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    m = c.select(*group, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 s0.alias("s0"), s1.alias("s1"), F.col("rows"),
                 _safe_ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("acc"))
    m = m.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1_", _f1(F.col("p1"), F.col("r1")))

    def weighted(a, b):
        return _safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("rows"))

    null = F.lit(None).cast("double")

    def row(cls, p, r, f, support):
        return F.struct(F.lit(cls).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        support.cast("bigint").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1_")) / 2, F.col("rows")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1_"), F.col("rows")),
        row("accuracy", null, null, F.col("acc"), F.col("rows")),
    )
    return m.select(*group, F.explode(rows).alias("r")).select(
        *group, "r.class", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support"))


def score_distribution(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Box-plot statistics of scores per group: interpolated quartiles, 1.5 IQR
    whiskers clamped to observed scores, and the count of scores outside them."""
    group = list(group)
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    quartiles = exact_quantiles(preds, group, "score", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quartiles = materialize(quartiles.withColumn("_lo", F.col("q1") - reach).withColumn("_hi", F.col("q3") + reach))
    score = F.col("score")
    return (preds.join(F.broadcast(quartiles), on=group).groupBy(*group, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean"),
        F.min(F.when(score >= F.col("_lo"), score)).alias("whisker_low"),
        F.max(F.when(score <= F.col("_hi"), score)).alias("whisker_high"),
        F.count_if((score < F.col("_lo")) | (score > F.col("_hi"))).alias("outliers"))
        .select(*group, "rows", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def binned_roc_auc(preds: DataFrame, group: Sequence[str], bins: int = 10_000) -> DataFrame:
    """ROC AUC from equal-width score bins over [0, 1] (ties within a bin count
    half): one pass, and the per-bin table is bounded by ``bins``."""
    group = list(group)
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = preds.groupBy(*group, b.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    w = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return cum.groupBy(*group).agg(
        (F.sum("pos") + F.sum("neg")).cast("bigint").alias("rows"),
        F.when((F.sum("pos") > 0) & (F.sum("neg") > 0),
               F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg")))
               / (F.sum("pos").cast("double") * F.sum("neg"))).alias("auc"))


def per_user_ranking(preds: DataFrame, group: Sequence[str], user: str, k: int = 10,
                     key: str = "review_id") -> DataFrame:
    """Per group and user: positives in the user's top k (score descending, ties
    by key), the user's positives, and DCG@k and IDCG@k with binary gains.

    ``row_number() <= k`` is planned as a per-user limit before the shuffle, so a
    very active user costs k rows per map task, not all of their rows.
    """
    group = list(group)
    w = Window.partitionBy(*group, user).orderBy(F.col("score").desc(), F.col(key).asc())
    top = preds.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    dcg = top.groupBy(*group, user).agg(
        F.count_if(F.col("label") == 1).alias("hits"),
        F.sum(F.when(F.col("label") == 1, F.lit(1.0) / F.log2(F.col("_r") + 1)).otherwise(0.0)).alias("dcg"))
    positives = preds.groupBy(*group, user).agg(F.count_if(F.col("label") == 1).alias("positives"))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("positives"), F.lit(k)).cast("int")), F.lit(0.0),
                        lambda acc, r: acc + F.lit(1.0) / F.log2(r + 1))
    return (positives.join(dcg, on=[*group, user])
            .withColumn("idcg", F.when(F.col("positives") > 0, ideal).otherwise(F.lit(0.0))))


def ndcg_at_k(preds: DataFrame, group: Sequence[str], user: str, k: int = 10) -> DataFrame:
    per_user = per_user_ranking(preds, group, user, k).where(F.col("positives") > 0)
    return per_user.groupBy(*group).agg(F.count(F.lit(1)).alias("users"),
                                        F.avg(F.col("dcg") / F.col("idcg")).alias(f"ndcg_at_{k}"))


def per_user_precision_at_k(preds: DataFrame, group: Sequence[str], user: str, k: int = 10) -> DataFrame:
    per_user = per_user_ranking(preds, group, user, k)
    return per_user.groupBy(*group).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("hits") / F.lit(float(k))).alias(f"precision_at_{k}"),
        F.avg(F.when(F.col("positives") > 0, F.col("hits") / F.col("positives"))).alias(f"recall_at_{k}"))


def approx_quartiles(preds: DataFrame, group: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group (rank error about 1/accuracy)."""
    q = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(*group, "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))
