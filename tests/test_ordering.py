"""Bucketed global row numbers and running totals against brute force: the
result must not depend on the bucket count, the bound mode or partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviewlake.operators.ordering import _row_ranges, global_row_number, running_totals


@pytest.fixture(scope="module")
def rows():
    # Random values made up for the test, with many ties on the leading column.
    rng = random.Random(3)
    return [(i, rng.randint(0, 40) * 1.0, rng.randint(0, 1), rng.randint(0, 5)) for i in range(500)]


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("bounds", ["range", "quantile"])
def test_global_row_number(spark, rows, buckets, bounds):
    df = spark.createDataFrame(rows, "id long, v double, g int, w int").repartition(7)
    got = global_row_number(df, ["v", "id"], name="rn", partition_by=["g"], buckets=buckets, bounds=bounds)
    result = {r["id"]: r["rn"] for r in got.collect()}
    for g in (0, 1):
        ordered = sorted((v, i) for i, v, gg, _ in rows if gg == g)
        for pos, (_, i) in enumerate(ordered, start=1):
            assert result[i] == pos


def test_one_value_for_all_rows_uses_several_buckets(spark):
    df = spark.range(0, 4000, 1, 4).select("id", F.lit(0.8).alias("v"), F.lit(1).alias("w"))
    cut = _row_ranges(df, ["v", "id"], [], 8)
    sizes = [r["count"] for r in cut.groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1500
    got = running_totals(df, ["v", "id"], {"cum": "w"}, buckets=8, bounds="rows")
    assert got.where("cum <> id + 1").count() == 0


@pytest.mark.parametrize("buckets", [1, 5])
def test_running_totals(spark, rows, buckets):
    df = spark.createDataFrame(rows, "id long, v double, g int, w int").repartition(5)
    got = running_totals(df, ["v", "id"], {"cum": "w"}, partition_by=["g"], buckets=buckets)
    result = {r["id"]: r["cum"] for r in got.collect()}
    for g in (0, 1):
        total = 0
        for v, i, w in sorted((v, i, w) for i, v, gg, w in rows if gg == g):
            total += w
            assert result[i] == total
