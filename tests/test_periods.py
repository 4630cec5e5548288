"""Periods of steady sentiment: the best of all divisions, and planted shifts."""

from __future__ import annotations

import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.operators.periods import divide, steady_periods
from reviewlake.plans import text


def _best_division(days: list[list[float]]) -> list[int]:
    """By trying every division of the days."""
    values = np.concatenate(days)
    price = 3 * values.var() * np.log(len(values))
    found = []
    for changes in range(len(days)):
        for cuts in combinations(range(1, len(days)), changes):
            parts = [np.concatenate(days[a:b]) for a, b in zip((0, *cuts), (*cuts, len(days)))]
            found.append((round(sum(((p - p.mean()) ** 2).sum() + price for p in parts), 9), changes, (0, *cuts)))
    return list(min(found)[2])


def _divide(days: list[list[float]]) -> list[int]:
    return divide(*(np.array([f(np.array(d)) for d in days], float) for f in (len, np.sum, lambda d: (d * d).sum())))


@pytest.mark.parametrize("seed", range(40))
def test_no_division_costs_less(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.choice([-0.5, 0.0, 0.5], 3), 3)
    days = [list(np.round(level + rng.choice([0, 0.02, 0.3]) * rng.standard_normal(rng.integers(1, 9)), 4)) for level in levels]
    assert _divide(days) == _best_division(days)


def test_ties_change_early():
    days = [[0.0] * 20, [0.5], [1.0] * 20]
    assert _divide(days) == _best_division(days) == [0, 1]
    assert _divide([[0.3], [0.3, 0.3], [0.3]]) == [0]


def test_finds_planted_shifts_only(spark):
    day = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 300).cast("int"))
    level = F.when(F.col("id") % 300 < 100, 0.6).when(F.col("id") % 300 < 220, -0.2).otherwise(0.4)
    rows = spark.range(30_000).select(day.alias("day"), (level + 0.3 * F.randn(5)).alias("shifted"), (0.3 * F.randn(6)).alias("steady"))
    rows = rows.select("day", F.explode(F.create_map(F.lit("shifted"), "shifted", F.lit("steady"), "steady")).alias("name", "value"))
    odd = spark.createDataFrame([(None, "steady", 9.0), (datetime.date(2020, 1, 1), None, 9.0), (datetime.date(2020, 1, 1), "steady", None),
                                 (datetime.date(2020, 1, 1), "once", 1.0)], "day date, name string, value double")
    found = steady_periods(rows.unionByName(odd), "name", "day", "value").orderBy("name", "period").collect()
    start = datetime.date(2020, 1, 1)
    assert [(r["name"], r["period"], (r["first_day"] - start).days, (r["last_day"] - start).days, r["rows"]) for r in found] == [
        ("once", 1, 0, 0, 1), ("shifted", 1, 0, 99, 10_000), ("shifted", 2, 100, 219, 12_000), ("shifted", 3, 220, 299, 8_000),
        ("steady", 1, 0, 299, 30_000)]
    assert found[2]["change"] == pytest.approx(-0.8, abs=0.02) and found[1]["change"] is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_review_lies_in_the_best_period(spark, request, which):
    folder = request.getfixturevalue(which)
    scores = text.review_sentiment_batch(spark, folder).select("review_id", "polarity")
    reviews = spark.read.parquet(f"{folder}/product_reviews.parquet").where("asin is not null and unixReviewTime is not null")
    by_product: dict = {}
    for r in reviews.join(scores, "review_id").select("asin", "unixReviewTime", "polarity").collect():
        by_product.setdefault(r["asin"], {}).setdefault(r["unixReviewTime"] // 86400, []).append(r["polarity"])
    found: dict = {}
    for r in text.sentiment_periods(spark, folder).orderBy("asin", "period").collect():
        found.setdefault(r["asin"], []).append(r)
    assert set(found) == set(by_product)
    epoch = datetime.date(1970, 1, 1)
    for asin, days in by_product.items():
        ordered = sorted(days)
        assert sum(r["reviews"] for r in found[asin]) == sum(map(len, days.values()))
        for r in found[asin]:
            inside = [p for d in ordered if r["first_day"] <= epoch + datetime.timedelta(d) <= r["last_day"] for p in days[d]]
            assert (r["reviews"], r["avg_polarity"]) == (len(inside), pytest.approx(np.mean(inside), abs=1e-9))
        if len(ordered) <= 12:
            starts = [ordered.index((r["first_day"] - epoch).days) for r in found[asin]]
            assert starts == _best_division([days[d] for d in ordered])
