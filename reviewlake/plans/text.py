"""Text and sentiment jobs over the review feed.

Sentiment jobs read every delivered review row (copies included) and the
sentiment lexicon table; keyword jobs use the fixed keyword stop list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.text import clean_text as clean_text_expr
from reviewlake.operators import sentiment, text
from reviewlake.operators.cleaning import clean_reviews
from reviewlake.operators.ordering import top_k
from reviewlake.operators.partitioning import spread
from reviewlake.operators.periods import steady_periods
from reviewlake.session import output_dir
from reviewlake.sources import tables
from reviewlake.sources.files import write_parquet


def _reviews(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The review rows' needed columns, spread over the cluster for text work."""
    return spread(tables.reviews(spark, data_dir).select(*columns))


def _lexicon(spark: SparkSession, data_dir: str) -> sentiment.Lexicon:
    return sentiment.load_lexicon(tables.lexicon(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row's text, normalized for text analytics."""
    return _reviews(spark, data_dir, ["review_id", "reviewText"]).select(
        "review_id", clean_text_expr(F.col("reviewText")).alias("clean_text"))


def extract_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent meaningful words of each review row."""
    return text.review_keywords(_reviews(spark, data_dir, ["review_id", "reviewText"]), k=k)


def item_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent meaningful words over each product's clean reviews."""
    clean = clean_reviews(tables.reviews(spark, data_dir), impute=False)
    return text.group_keywords(clean.where(F.col("asin").isNotNull()).select("asin", "reviewText"), k=k)


def review_sentiment_batch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Classify every review row with the polarity scorer, write the classified
    table and return it as read back."""
    out = out or output_dir(spark, "review_sentiment_batch")
    lex = _lexicon(spark, data_dir)
    classified = sentiment.classify_reviews(_reviews(spark, data_dir, ["review_id", "reviewText"]), lex)
    result = classified.select("review_id", "polarity", "sentiment", "confidence", "positive_words", "negative_words")
    write_parquet(result, f"{out}/classified_reviews")
    return spark.read.parquet(f"{out}/classified_reviews")


def combined_sentiment(spark: SparkSession, data_dir: str, method: str = "both") -> DataFrame:
    """Score every review row with the chosen scorer (polarity, valence or both)."""
    lex = _lexicon(spark, data_dir)
    return sentiment.score_reviews(_reviews(spark, data_dir, ["review_id", "reviewText"]), lex,
                                   method=method).drop("reviewText")


def valence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound score and positive/negative/neutral shares of every review row."""
    return combined_sentiment(spark, data_dir, method="valence").drop("method")


def _labelled(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    lex = _lexicon(spark, data_dir)
    return sentiment.label_reviews(_reviews(spark, data_dir, columns), lex)


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, count and share per label and mean confidence over all rows."""
    return sentiment.sentiment_summary(_labelled(spark, data_dir, ["review_id", "reviewText"]))


def top_sentiment_reviews(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most confidently positive and negative review rows."""
    labelled = _labelled(spark, data_dir, ["review_id", "reviewText"]).select("review_id", "sentiment", "confidence")
    ranked = top_k(labelled, ["sentiment"], [F.col("confidence").desc(), F.col("review_id").asc()], n)
    # Neutral ranks are dropped by exploding an empty array rather than by a
    # filter, which the optimizer would push below the scoring and run twice.
    kept = F.when(F.col("sentiment") == "neutral", F.array()).otherwise(
        F.array(F.struct(F.col("sentiment").alias("label"), "rank", "review_id", "confidence")))
    return ranked.select(F.explode(kept).alias("r")).select("r.label", "r.rank", "r.review_id", "r.confidence")


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment summary per product key over its review rows."""
    labelled = _labelled(spark, data_dir, ["asin", "reviewText"]).where(F.col("asin").isNotNull())
    return sentiment.group_sentiment(labelled, "asin").select(
        "asin", "total", "positive", "negative", "neutral", "positive_ratio", "negative_ratio", "avg_confidence")


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive review rows per exact review timestamp."""
    labelled = _labelled(spark, data_dir, ["unixReviewTime", "reviewText"]).where(
        F.col("unixReviewTime").isNotNull())
    return (labelled.groupBy(F.timestamp_seconds("unixReviewTime").alias("review_time"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg((F.col("sentiment") == "positive").cast("double")).alias("positive_ratio")))


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, positives and positive share per UTC calendar day."""
    labelled = _labelled(spark, data_dir, ["unixReviewTime", "reviewText"]).where(
        F.col("unixReviewTime").isNotNull())
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    return (labelled.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("sentiment") == "positive").alias("positive"))
            .withColumn("positive_ratio", F.col("positive") / F.col("reviews")))


def sentiment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's review history divided into periods of steady polarity, to see when the
    sentiment about it shifted and by how much."""
    rows = _reviews(spark, data_dir, ["asin", "unixReviewTime", "reviewText"]).where("asin is not null and unixReviewTime is not null")
    scored = sentiment.classify_reviews(rows, _lexicon(spark, data_dir)).select(
        "asin", F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int")).alias("day"), "polarity")
    return steady_periods(scored, "asin", "day", "polarity").select(
        "asin", "period", "first_day", "last_day", F.col("rows").alias("reviews"), F.col("mean").alias("avg_polarity"), "change")
