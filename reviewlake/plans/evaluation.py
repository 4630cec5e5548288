"""Evaluation jobs over stored model predictions and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.operators.bootstrap import difference_intervals
from reviewlake.operators.cleaning import dedup_reviews
from reviewlake.session import output_dir
from reviewlake.sources import tables
from reviewlake.sources.files import read_csv, write_csv

GROUP = ["model_name"]


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.predictions(spark, data_dir).select("model_name", "review_id", "label", "score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the four confusion cells with counts and percent."""
    return ev.confusion_matrix(_preds(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, (threshold, fpr, tpr) at every distinct score."""
    return ev.roc_curve(_preds(spark, data_dir), GROUP)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, precision and recall at every distinct score, and average precision."""
    return ev.precision_recall_curve(_preds(spark, data_dir), GROUP)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and label, box-plot statistics of the scores."""
    return ev.score_distribution(_preds(spark, data_dir), ["model_name", "label"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, per-class precision, recall, F1 and support with averages."""
    return ev.classification_report(_preds(spark, data_dir), GROUP)


def compare_models(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row of the twelve headline metrics per model, written as a headed CSV
    file and returned as read back."""
    out = out or output_dir(spark, "compare_models")
    metrics = ev.headline_metrics(_preds(spark, data_dir), GROUP)
    write_csv(metrics, f"{out}/model_comparison")
    return read_csv(spark, f"{out}/model_comparison", metrics.schema)


def model_difference_intervals(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Differences between the metrics of every two models, with 95% intervals over resampled reviews."""
    return difference_intervals(_preds(spark, data_dir), seed=seed)


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, log loss, AUC, precision, recall and F1."""
    preds = _preds(spark, data_dir)
    cls = ev.classification_metrics(ev.confusion_counts(preds, GROUP))
    return (cls.join(ev.log_loss(preds, GROUP), on=GROUP).join(ev.roc_auc(preds, GROUP), on=GROUP)
            .select("model_name", F.col("rows").cast("bigint"), "log_loss", "auc", "precision", "recall", "f1"))


def _with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables.reviews(spark, data_dir).select("review_id", "reviewerID")
    return (_preds(spark, data_dir).join(reviews, on="review_id")
            .where(F.col("reviewerID").isNotNull()))


def ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per model, mean NDCG@k over users with at least one positive."""
    return ev.ndcg_at_k(_with_users(spark, data_dir), GROUP, "reviewerID", k)


def per_user_precision_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per model, precision@k and recall@k within each user's ranking, averaged."""
    return ev.per_user_precision_at_k(_with_users(spark, data_dir), GROUP, "reviewerID", k)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, AUC from 10,000 score bins."""
    return ev.binned_roc_auc(_preds(spark, data_dir), GROUP)


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and label, approximate score quartiles."""
    return ev.approx_quartiles(_preds(spark, data_dir), ["model_name", "label"])


def training_history(spark: SparkSession, data_dir: str, patience: int = 5) -> DataFrame:
    """Per training run: epochs, best epoch by validation AUC, early-stop point,
    learning-rate cuts and final training loss."""
    log = tables.epoch_log(spark, data_dir).dropDuplicates()
    by_epoch = Window.partitionBy("run_id").orderBy("epoch")
    earlier = by_epoch.rowsBetween(Window.unboundedPreceding, -1)
    log = log.withColumn("_prev_best", F.max("val_auc").over(earlier))
    improved = F.col("val_auc").isNotNull() & (F.col("_prev_best").isNull() | (F.col("val_auc") > F.col("_prev_best")))
    log = log.withColumn("_improved", improved.cast("int"))
    last = by_epoch.rowsBetween(-(patience - 1), 0)
    log = (log.withColumn("_recent_improved", F.sum("_improved").over(last))
              .withColumn("_recent_rows", F.count(F.lit(1)).over(last))
              .withColumn("_cut", (F.col("learning_rate") < F.lag("learning_rate").over(by_epoch)).cast("int")))
    stop = (F.col("_recent_rows") == patience) & (F.col("_recent_improved") == 0)
    best = F.max_by(F.struct("epoch", "val_auc", "val_loss"),
                    F.struct(F.col("val_auc"), -F.col("epoch")))
    return log.groupBy("run_id").agg(
        F.first("model_name").alias("model_name"),
        F.count_distinct("epoch").cast("int").alias("epochs"),
        F.when(F.max("val_auc").isNotNull(), best["epoch"]).cast("int").alias("best_epoch"),
        F.when(F.max("val_auc").isNotNull(), best["val_auc"]).alias("best_val_auc"),
        F.when(F.max("val_auc").isNotNull(), best["val_loss"]).alias("best_val_loss"),
        F.min(F.when(stop, F.col("epoch"))).cast("int").alias("early_stop_epoch"),
        F.coalesce(F.sum("_cut"), F.lit(0)).cast("int").alias("lr_cuts"),
        F.max_by("train_loss", "epoch").alias("final_train_loss"),
    )
