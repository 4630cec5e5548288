"""Cleaning of the raw review feed: copies, defaults, imputation, validity, ids.

The steps run in this order: drop repeated payloads, impute ``day_diff`` from the
deduplicated rows, keep valid ratings and non-empty texts, then encode ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.votes import helpful_votes
from reviewlake.operators.ordering import global_row_number
from reviewlake.session import materialize

PAYLOAD = ["reviewerID", "asin", "overall", "reviewText", "summary", "helpful", "day_diff",
           "unixReviewTime"]


def dedup_reviews(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """Drop rows whose payload (every column but ``key``) equals, nulls included,
    that of a row with a smaller key; the first delivery wins.

    A group-by on the payload with ``min(key)``: map-side partial aggregation
    collapses copies before the shuffle, so even a payload repeated a billion
    times costs one row per map task.
    """
    payload = [c for c in raw.columns if c != key]
    return raw.groupBy(*payload).agg(F.min(key).alias(key)).select(*raw.columns)


def median_of(df: DataFrame, column: str):
    """Exact median (mean of the two middle values for an even count) of the
    non-null values, as a scalar-subquery column.

    Spark's ``percentile`` keeps a count per distinct value and merges them map
    side, so memory grows with distinct values (whole days here), not rows.
    """
    return df.select(F.percentile(F.col(column), F.lit(0.5)).alias("m")).scalar()


def impute_day_diff(deduped: DataFrame, column: str = "day_diff") -> DataFrame:
    """Fill null ``day_diff`` with the median of the non-null values."""
    return deduped.withColumn(column, F.coalesce(F.col(column), median_of(deduped, column)))


def valid_reviews(df: DataFrame) -> DataFrame:
    """Keep ratings within 1..5 and non-null, non-empty text (white space counts
    as text)."""
    return df.where(F.col("overall").between(1, 5) & F.col("reviewText").isNotNull()
                    & (F.length("reviewText") > 0))


def clean_reviews(raw: DataFrame, impute: bool = True) -> DataFrame:
    """Copies removed, ``day_diff`` imputed on the deduplicated rows, invalid rows
    dropped."""
    deduped = dedup_reviews(raw)
    if impute:
        deduped = impute_day_diff(deduped)
    return valid_reviews(deduped)


def clean_ratings(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """The rows of ``clean_reviews`` without text and summary, ``day_diff`` as delivered.

    Copies agree on whether they are valid, so invalid rows go first, and texts are
    compared by one SHA-256 of both: no text is shuffled.
    """
    kept = [c for c in raw.columns if c not in (key, "reviewText", "summary")]
    # The size of the text tells where the summary begins, and the colon that there is one.
    both = F.concat(F.octet_length("reviewText").cast("string"), F.lit(":"), "reviewText",
                    F.coalesce(F.concat(F.lit(":"), "summary"), F.lit("")))
    digest = F.unhex(F.sha2(both.cast("binary"), 256)).alias("_texts")
    return valid_reviews(raw).groupBy(*kept, digest).agg(F.min(key).alias(key)).select(key, *kept)


def with_votes(df: DataFrame, column: str = "helpful") -> DataFrame:
    """Add ``helpful_yes`` and ``total_vote`` parsed from ``[yes, total]`` text."""
    yes, total = helpful_votes(F.col(column))
    return df.withColumn("helpful_yes", yes).withColumn("total_vote", total)


def encode_ids(df: DataFrame, key: str, id_name: str, order: str = "review_id",
               buckets: int | None = None) -> DataFrame:
    """Add ``id_name``: the 0-based rank of each ``key`` value by its smallest
    ``order`` value (first-seen order). Null is one key.

    The dictionary (one row per key) is stored once, ranked with a bucketed
    global row number and joined back null-safely; adaptive skew-join splitting
    handles hot keys.
    """
    first = materialize(df.groupBy(key).agg(F.min(order).alias("_first")))
    ranked = global_row_number(first, ["_first"], name="_rn", buckets=buckets)
    dictionary = ranked.select(F.col(key).alias("_key"), (F.col("_rn") - 1).alias(id_name))
    joined = df.join(dictionary, df[key].eqNullSafe(dictionary["_key"]), "inner")
    return joined.drop("_key")


def surrogate_ids(clean: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fallback ids: user = 0-based ordinal of the row by ``review_id``; item =
    ``floor(overall)*1000 + pmod(helpful_yes, 100)``.

    These ids encode the rating, so the item id alone reveals the label
    (``item >= 4000`` exactly when ``overall >= 4``). Opt-in only.
    """
    yes, _ = helpful_votes(F.col("helpful"))
    numbered = global_row_number(clean.select("review_id", "overall", "helpful"), ["review_id"],
                                 name="_rn", buckets=buckets)
    return numbered.select(
        "review_id",
        (F.col("_rn") - 1).cast("bigint").alias("user_surrogate"),
        (F.floor("overall").cast("bigint") * 1000 + F.pmod(yes, F.lit(100))).cast("bigint")
        .alias("item_surrogate"))
