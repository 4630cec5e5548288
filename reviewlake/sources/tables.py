"""Explicit schemas and readers for the service's tables.

Every table is read with a fixed schema (no inference), so a job's plan does not
depend on the files it happens to meet, and Parquet column pruning and filter
pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("day_diff", T.DoubleType()),
    T.StructField("unixReviewTime", T.LongType()),
])

USER_FACTORS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("reviewerID", T.StringType(), False),
    T.StructField("factors", T.ArrayType(T.FloatType()), False),
    T.StructField("bias", T.DoubleType(), False),
])

ITEM_FACTORS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType(), False),
    T.StructField("asin", T.StringType(), False),
    T.StructField("factors", T.ArrayType(T.FloatType()), False),
    T.StructField("bias", T.DoubleType(), False),
])

MODEL_META_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), False),
    T.StructField("embedding_dim", T.IntegerType()),
    T.StructField("global_bias", T.DoubleType(), False),
    T.StructField("hidden_layers", T.ArrayType(T.IntegerType()), False),
    T.StructField("trained_at", T.TimestampType(), False),
])

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("item_id", T.LongType(), False),
    T.StructField("interaction_type", T.StringType(), False),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("ingested_at", T.TimestampType(), False),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("num_recommendations", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("requested_at", T.TimestampType(), False),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), False),
    T.StructField("review_id", T.LongType(), False),
    T.StructField("label", T.IntegerType(), False),
    T.StructField("score", T.DoubleType(), False),
])

EPOCH_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("train_loss", T.DoubleType(), False),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_auc", T.DoubleType()),
    T.StructField("val_precision", T.DoubleType()),
    T.StructField("val_recall", T.DoubleType()),
    T.StructField("val_f1", T.DoubleType()),
    T.StructField("learning_rate", T.DoubleType(), False),
    T.StructField("logged_at", T.TimestampType(), False),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("modifier", T.DoubleType()),
])

BROWSING_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])

SCHEMAS = {
    "browse_log": BROWSING_SCHEMA,
    "product_reviews": REVIEWS_SCHEMA,
    "user_factors": USER_FACTORS_SCHEMA,
    "item_factors": ITEM_FACTORS_SCHEMA,
    "model_meta": MODEL_META_SCHEMA,
    "interaction_log": INTERACTIONS_SCHEMA,
    "rec_requests": REQUESTS_SCHEMA,
    "model_predictions": PREDICTIONS_SCHEMA,
    "epoch_log": EPOCH_LOG_SCHEMA,
    "sentiment_lexicon": LEXICON_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its explicit schema."""
    schema = SCHEMAS[name]
    # Parquet files may declare columns nullable; keep the declared types and let
    # the reader check them, but do not claim non-nullability we cannot enforce.
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_factors")


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_factors")


def model_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_meta")


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_log")


def browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "browse_log")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_log")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")
