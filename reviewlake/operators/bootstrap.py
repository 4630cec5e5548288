"""How sure the difference between two scored models is, by resampling their common reviews.

The counting metrics depend on eight counts of every pair of models, which are resampled as
such. The area under the ROC curve is a mean over positives plus one over negatives of how
high each review is placed (DeLong et al., 1988); these placements are resampled with Poisson
weights, in one pass over their counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.workers import ship_by_value
from reviewlake.operators.evaluation import threshold_curve

ship_by_value(sys.modules[__name__])

PAIR = ["model_a", "model_b"]
LOTS = 64  # tasks that draw the weights of a pair's placements
CHUNK = 1000  # placements whose weights are held at once
METRICS = ("accuracy", "precision", "recall", "f1", "auc")
INTERVALS = ("model_a string, model_b string, metric string, reviews long, difference double, lower double, upper double, "
             "significant boolean")


def model_pairs(preds: DataFrame) -> DataFrame:
    """Reviews scored by two models: (model_a, model_b, label, score_a, score_b)."""
    a = preds.select("review_id", F.col("model_name").alias("model_a"), "label", F.col("score").alias("score_a"))
    b = preds.select("review_id", F.col("model_name").alias("model_b"), F.col("score").alias("score_b"))
    return a.join(b, on="review_id").where("model_a < model_b").drop("review_id")


def placement_differences(pairs: DataFrame) -> DataFrame:
    """(model_a, model_b, label, apart, rows): how much higher model_a places reviews than model_b.

    A positive's place is the share of negatives scored lower, a negative's the share of
    positives scored higher; equal scores count half. Without one of the classes there are no rows.
    """
    placed = pairs
    for side in ("a", "b"):
        curve = threshold_curve(pairs.select(*PAIR, "label", F.col(f"score_{side}").alias("score")), PAIR).where("P > 0 and N > 0")
        place = curve.select(*PAIR, F.col("score").alias(f"score_{side}"), ((F.col("N") - F.col("fp") + F.col("neg") / 2) / F.col("N")).alias(f"up_{side}"),
                             ((F.col("tp") - F.col("pos") / 2) / F.col("P")).alias(f"down_{side}"))
        placed = placed.join(place, on=[*PAIR, f"score_{side}"])
    apart = F.when(F.col("label") == 1, F.col("up_a") - F.col("up_b")).otherwise(F.col("down_a") - F.col("down_b"))
    return placed.groupBy(*PAIR, (F.col("label") == 1).cast("int").alias("label"), apart.alias("apart")).agg(F.count("*").alias("rows"))


def _metrics(counts: np.ndarray, side: int) -> list[np.ndarray]:
    """Accuracy, precision, recall and F1 of one model from counts[..., label, predicted by a, predicted by b]."""
    own = counts.sum(axis=-1 if side == 0 else -2).astype(float)
    hits, flagged, positive = own[..., 1, 1], own[..., 1].sum(-1), own[..., 1, :].sum(-1)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    precision, recall = ratio(hits, flagged), ratio(hits, positive)
    return [ratio(hits + own[..., 0, 0], own.sum((-1, -2))), precision, recall, ratio(2 * precision * recall, precision + recall)]


def difference_intervals(preds: DataFrame, draws: int = 4000, seed: int = 42, threshold: float = 0.5) -> DataFrame:
    """Per pair of models and metric, the difference over their common reviews with its 95% interval.

    ``preds`` holds (model_name, review_id, label, score), each model and review once.
    Resampled differences that do not exist, for want of a class, are left out.
    """
    pairs = model_pairs(preds)

    def weigh(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("apart")
        first = table.iloc[0]
        names = [int(x) for x in f"{first['model_a']}\0{first['model_b']}".encode()]
        rng = np.random.default_rng([seed, int(first["lot"]), int(first["label"]), *names])
        apart, rows = table["apart"].to_numpy(), table["rows"].to_numpy()
        total, weights = np.zeros(draws), np.zeros(draws)
        for low in range(0, len(rows), CHUNK):
            drawn = rng.poisson(rows[low:low + CHUNK], (draws, len(rows[low:low + CHUNK])))
            total += drawn @ apart[low:low + CHUNK]
            weights += drawn.sum(1)
        # The first place holds the figures of the reviews as they are.
        return pd.DataFrame({"model_a": [first["model_a"]], "model_b": [first["model_b"]], "label": [first["label"]], "predicted_a": [0], "predicted_b": [0],
                             "rows": [0], "total": [np.append(rows @ apart, total)], "weights": [np.append(rows.sum(), weights)]})

    def intervals(table: pd.DataFrame) -> pd.DataFrame:
        cells, places = table[table["total"].isna()], table[table["total"].notna()]
        counts = np.zeros((2, 2, 2), np.int64)
        counts[cells["label"], cells["predicted_a"], cells["predicted_b"]] = cells["rows"]
        names = [int(x) for x in "\0".join(table.iloc[0][PAIR]).encode()]
        drawn = np.random.default_rng([seed, *names]).multinomial(counts.sum(), (counts / counts.sum()).reshape(-1), draws).reshape(-1, 2, 2, 2)
        every = np.concatenate([counts[None], drawn])
        apart = [a - b for a, b in zip(_metrics(every, 0), _metrics(every, 1), strict=True)]
        area = np.full(draws + 1, np.nan)
        if len(places):
            total, weights = ([np.sum(list(places.loc[places["label"] == label, c]), axis=0) for label in (0, 1)] for c in ("total", "weights"))
            both = (weights[0] > 0) & (weights[1] > 0)
            up, down = (np.divide(t, w, out=np.full(draws + 1, np.nan), where=both) for t, w in zip(total, weights, strict=True))
            area = up + down - up[0]
            area[0] = up[0]
        rows = []
        for name, values in zip(METRICS, [*apart, area], strict=True):
            lower, upper = (None, None) if np.isnan(values[0]) else map(float, np.nanquantile(values[1:], [0.025, 0.975]))
            known = lower is not None
            rows.append((*table.iloc[0][PAIR], name, int(counts.sum()), float(values[0]) if known else None, lower, upper, not lower <= 0 <= upper if known else None))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in INTERVALS.split(", ")]).astype({"significant": object})

    shape = "model_a string, model_b string, label int, predicted_a int, predicted_b int, rows long, total array<double>, weights array<double>"
    none = F.lit(None).cast("array<double>")
    cells = (pairs.groupBy(*PAIR, (F.col("label") == 1).cast("int").alias("label"), (F.col("score_a") > threshold).cast("int").alias("predicted_a"),
                           (F.col("score_b") > threshold).cast("int").alias("predicted_b")).agg(F.count("*").alias("rows"))
             .withColumn("total", none).withColumn("weights", none))
    lot = F.pmod(F.xxhash64("apart"), F.lit(LOTS)).alias("lot")
    weighed = placement_differences(pairs).select("*", lot).groupBy(*PAIR, "label", "lot").applyInPandas(weigh, shape)
    return cells.unionByName(weighed).groupBy(*PAIR).applyInPandas(intervals, INTERVALS)
