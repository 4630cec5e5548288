"""Jobs that follow the audience of the reviewed products over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import audience
from reviewlake.session import output_dir
from reviewlake.sources import tables
from reviewlake.sources.files import write_parquet

# Exact counts; the job's estimates equal them while a year has few different values.
AUDIENCE_OVERLAP = """
WITH active AS (
  SELECT DISTINCT kind, value, year(make_date(1970, 1, 1) + CAST(floor(unixReviewTime / 86400) AS INT)) AS y
  FROM (SELECT 'user' AS kind, reviewerID AS value, unixReviewTime FROM product_reviews
        UNION ALL SELECT 'item', asin, unixReviewTime FROM product_reviews)
  WHERE value IS NOT NULL AND unixReviewTime IS NOT NULL
), sizes AS (SELECT kind, y, count(*) AS n FROM active GROUP BY kind, y)
SELECT a.kind, a.y::INT AS year_a, b.y::INT AS year_b, a.n AS in_a, b.n AS in_b,
       (SELECT count(*) FROM active p JOIN active q USING (kind, value)
        WHERE p.kind = a.kind AND p.y = a.y AND q.y = b.y) AS in_both
FROM sizes a JOIN sizes b ON a.kind = b.kind AND a.y < b.y
"""


def audience_overlap(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How many reviewers and products of one calendar year are active again in another.

    Writes one summary per kind and day to ``daily_summaries`` and answers from these alone.
    """
    out = out or output_dir(spark, "audience_overlap")
    reviews = tables.reviews(spark, data_dir).select(
        "reviewerID", "asin", F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int")).alias("day"))
    write_parquet(audience.daily_summaries(reviews, "day", {"user": "reviewerID", "item": "asin"}), f"{out}/daily_summaries")
    years = audience.period_summaries(spark.read.parquet(f"{out}/daily_summaries"), F.year("day"))
    return audience.overlaps(years).withColumnsRenamed({"period_a": "year_a", "period_b": "year_b"})
