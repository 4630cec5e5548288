"""Audiences from small daily summaries: how many different users or products a period has,
and how many of them come back in another.

A summary is a theta sketch. Sketches of days merge into that of any period, and those of two
periods intersect, so old reviews are never read again. Up to 32,768 different values a sketch
is exact; beyond that its standard error is about 0.6%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_SIZE = 15


def daily_summaries(rows: DataFrame, day: str, kinds: dict[str, str]) -> DataFrame:
    """(kind, day, summary): the different values of each of ``kinds``, name to column, on each
    day. Rows without a day and null values are left out; repeated rows change nothing."""
    values = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value"))
                                 for kind, column in kinds.items()]))
    return (rows.where(F.col(day).isNotNull()).select(F.col(day).alias("day"), values.alias("of")).where("of.value is not null")
            .groupBy("of.kind", "day").agg(F.theta_sketch_agg("of.value", LOG_SIZE).alias("summary")))


def period_summaries(daily: DataFrame, period: Column) -> DataFrame:
    """(kind, period, summary) of the days that ``period`` puts together; days where it is null
    belong to none."""
    return (daily.withColumn("period", period).where("period is not null").groupBy("kind", "period")
            .agg(F.theta_union_agg("summary", LOG_SIZE).alias("summary")))


def overlaps(periods: DataFrame) -> DataFrame:
    """For every kind and two periods, the earlier first: different values in each and in both."""
    a, b = (periods.select("kind", F.col("period").alias(f"period_{side}"), F.col("summary").alias(side)) for side in "ab")
    size = F.theta_sketch_estimate
    return a.join(b, "kind").where("period_a < period_b").select(
        "kind", "period_a", "period_b", size("a").alias("in_a"), size("b").alias("in_b"),
        size(F.theta_intersection("a", "b")).alias("in_both"))
