"""Intervals of model differences against drawing whole reviews one by one."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reviewlake.operators.bootstrap import difference_intervals
from reviewlake.plans import evaluation


def area(label: np.ndarray, score: np.ndarray) -> float:
    if label.all() or not label.any():
        return np.nan
    ranks = pd.Series(score).rank().to_numpy()
    positive = label.sum()
    return (ranks[label].sum() - positive * (positive + 1) / 2) / (positive * (len(label) - positive))


def metrics(label: np.ndarray, score: np.ndarray) -> np.ndarray:
    flagged = score > 0.5
    hits = (flagged & label).sum()
    precision, recall = hits / max(flagged.sum(), 1), hits / max(label.sum(), 1)
    return np.array([(flagged == label).mean(), precision, recall, 2 * precision * recall / max(precision + recall, 1e-300), area(label, score)])


@pytest.mark.parametrize("size", [60, 1500])
def test_shares_outside_the_interval(spark, size):
    rng = np.random.default_rng(size)
    label = rng.random(size) < 0.8
    scores = {m: np.round(np.clip(0.45 + 0.25 * label + rng.normal(0, s, size), 0, 1), 2) for m, s in (("x", 0.3), ("y", 0.4), ("z", 0.3))}
    rows = [(m, i, int(label[i]), float(s[i])) for m, s in scores.items() for i in range(size) if m != "z" or i % 2]
    table = spark.createDataFrame([*rows, ("alone", 10**6, 1, 0.5)], "model_name string, review_id long, label int, score double")
    got = {(r["model_a"], r["model_b"], r["metric"]): r for r in difference_intervals(table).collect()}
    assert len(got) == 15
    for a, b in (("x", "y"), ("x", "z")):
        common = np.arange(size) if b == "y" else np.arange(1, size, 2)
        drawn = np.array([metrics(label[pick], scores[a][pick]) - metrics(label[pick], scores[b][pick]) for pick in rng.choice(common, (2000, len(common)))])
        exact = metrics(label[common], scores[a][common]) - metrics(label[common], scores[b][common])
        for column, name in enumerate(("accuracy", "precision", "recall", "f1", "auc")):
            row, values = got[a, b, name], drawn[:, column][~np.isnan(drawn[:, column])]
            assert row["reviews"] == len(common) and row["difference"] == pytest.approx(exact[column], abs=1e-12)
            assert (values < row["lower"] - 1e-12).mean() <= 0.05 and (values <= row["lower"] + 1e-12).mean() >= 0.01
            assert (values > row["upper"] + 1e-12).mean() <= 0.05 and (values >= row["upper"] - 1e-12).mean() >= 0.01
            assert row["significant"] == (not row["lower"] <= 0 <= row["upper"])


def test_equal_models_and_one_class(spark):
    rows = [(m, i, 1, i / 40) for m in ("x", "y") for i in range(40)]
    table = spark.createDataFrame([*rows, *[(m, 100 + i, 0, i / 10) for m in ("v", "w") for i in range(9)], *[(m, 200 + i, i % 2, i / 10) for m in ("s", "t") for i in range(9)]],
                                  "model_name string, review_id long, label int, score double")
    for row in difference_intervals(table).collect():
        figures = (row["difference"], row["lower"], row["upper"], row["significant"])
        assert figures == ((None,) * 4 if row["metric"] == "auc" and row["model_a"] != "s" else (0.0, 0.0, 0.0, False))
    assert difference_intervals(table.limit(0)).count() == 0


def test_same_seed_same_rows(spark, sf01):
    once, again = (sorted(map(tuple, evaluation.model_difference_intervals(spark, sf01).collect())) for _ in range(2))
    assert once == again and len(once) == 30
