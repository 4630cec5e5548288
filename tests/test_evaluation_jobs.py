"""Evaluation jobs against their reference SQL, plus hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.plans import evaluation, evaluation_sql
from tests.oracle import assert_same, duck

CASES = [
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    (evaluation.precision_recall_curve, evaluation_sql.PRECISION_RECALL_CURVE),
    (evaluation.score_distribution, evaluation_sql.SCORE_DISTRIBUTION),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT),
    (evaluation.compare_models, evaluation_sql.COMPARE_MODELS),
    (evaluation.validation_metrics, evaluation_sql.VALIDATION_METRICS),
    (evaluation.ndcg_at_k, evaluation_sql.NDCG_AT_K),
    (evaluation.per_user_precision_at_k, evaluation_sql.PER_USER_PRECISION_AT_K),
    (evaluation.training_history, evaluation_sql.TRAINING_HISTORY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _preds(spark, rows):
    return spark.createDataFrame(rows, "model_name string, review_id long, label int, score double")


def test_hand_computed_metrics(spark):
    # Scores 0.9, 0.8, 0.5, 0.2 with labels 1, 0, 1, 0.
    preds = _preds(spark, [("m", 1, 1, 0.9), ("m", 2, 0, 0.8), ("m", 3, 1, 0.5), ("m", 4, 0, 0.2)])
    row = ev.headline_metrics(preds, ["model_name"]).first()
    assert row["accuracy"] == pytest.approx(0.5)
    assert row["precision"] == pytest.approx(0.5)
    assert row["recall"] == pytest.approx(0.5)
    assert row["f1"] == pytest.approx(0.5)
    assert row["auc"] == pytest.approx(0.75)
    assert row["precision_at_5"] == pytest.approx(0.4)
    assert row["recall_at_5"] == pytest.approx(1.0)
    assert row["map"] == pytest.approx(0.833333, abs=1e-6)


def test_ties_count_half(spark):
    preds = _preds(spark, [("m", 1, 1, 0.5), ("m", 2, 0, 0.5)])
    assert ev.roc_auc(preds, ["model_name"]).first()["auc"] == pytest.approx(0.5)
    assert ev.ranking_metrics(preds, ["model_name"]).first()["map"] == pytest.approx(1.0)
    pr = ev.precision_recall_curve(preds, ["model_name"]).first()
    assert pr["average_precision"] == pytest.approx(0.5)


def test_one_class_auc_is_null(spark):
    preds = _preds(spark, [("m", 1, 1, 0.4), ("m", 2, 1, 0.6)])
    assert ev.roc_auc(preds, ["model_name"]).first()["auc"] is None


def test_binned_auc_close_to_exact(spark, sf01):
    approx = {r["model_name"]: r for r in evaluation.approx_roc_auc(spark, sf01).collect()}
    exact = {r["model_name"]: r["auc"] for r in ev.roc_auc(evaluation._preds(spark, sf01), ["model_name"]).collect()}
    for name, a in exact.items():
        assert approx[name]["auc"] == pytest.approx(a, rel=0.01)


def test_approx_quartiles_within_rank_error(spark, sf01):
    preds = evaluation._preds(spark, sf01)
    approx = evaluation.approx_score_quartiles(spark, sf01).collect()
    for row in approx:
        scores = sorted(r["score"] for r in preds.where((F.col("model_name") == row["model_name"])
                                                        & (F.col("label") == row["label"])).collect())
        n = len(scores)
        assert row["rows"] == n
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = row[name]
            assert v in scores
            below = sum(1 for s in scores if s < v)
            above = sum(1 for s in scores if s > v)
            assert below <= q * n + 0.01 * n and above <= (1 - q) * n + 0.01 * n
