"""Exact quantiles against NumPy, for groups large and small."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.operators.quantiles import exact_quantiles

WANTED = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.999, "most": 1.0}


def test_equal_numpy(spark):
    n = F.col("id")
    value = (F.when(F.col("name") == "smooth", F.pow(F.rand(1), F.lit(9.0)))
             .when(F.col("name") == "tied", F.when(n % 3 == 0, 0.5).otherwise(F.round(F.rand(2), 3)))
             .when(F.col("name") == "short", F.when(n < 4, n * 1.5)).when(F.col("name") == "single", F.when(n == 7, -2.0)))
    names = F.explode(F.array(*map(F.lit, ["smooth", "tied", "short", "single", "empty"])))
    rows = spark.range(60_001).withColumn("name", names).select("name", value.alias("score")).checkpoint()
    found = {r["name"]: r for r in exact_quantiles(rows, ["name"], "score", WANTED).collect()}
    assert set(found) == {"smooth", "tied", "short", "single"}
    for name, row in found.items():
        scores = [r["score"] for r in rows.where((F.col("name") == name) & F.col("score").isNotNull()).collect()]
        for column, share in WANTED.items():
            assert row[column] == pytest.approx(np.quantile(scores, share), rel=1e-12, abs=1e-15)
