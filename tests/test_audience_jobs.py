"""Audience summaries: exact while small, within 3% when large, and mergeable over any days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import audience
from reviewlake.plans.audience import AUDIENCE_OVERLAP, audience_overlap
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(audience_overlap(spark, folder), duck(folder), AUDIENCE_OVERLAP)


def test_large_audiences_over_any_days(spark):
    # Day d has the users from 20,000 d to 20,000 d + 100,000.
    day = F.explode(F.sequence(F.lit(0), F.lit(9)))
    visits = spark.range(100_000).withColumn("d", day).select(
        F.date_add(F.lit("2024-03-01").cast("date"), F.col("d")).alias("day"), (F.col("id") + 20_000 * F.col("d")).alias("user"))
    daily = audience.daily_summaries(visits, "day", {"user": "user"})
    again = daily.unionByName(daily.where("day = '2024-03-02'"))
    period = F.when(F.dayofmonth("day") <= 4, "first").when(F.dayofmonth("day").between(6, 8), "second")
    row = audience.overlaps(audience.period_summaries(again, period)).collect()
    assert len(row) == 1 and (row[0]["period_a"], row[0]["period_b"]) == ("first", "second")
    # Users 0 to 160,000 and 100,000 to 240,000: 60,000 in both, 240,000 in either.
    assert row[0]["in_a"] == pytest.approx(160_000, rel=0.03)
    assert row[0]["in_b"] == pytest.approx(140_000, rel=0.03)
    assert row[0]["in_both"] == pytest.approx(60_000, abs=0.03 * 240_000)
