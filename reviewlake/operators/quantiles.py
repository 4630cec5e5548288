"""Exact quantiles of groups of any size, without sorting a group in one task.

A sketch first brackets each wanted place; only values inside the brackets, about a
thousandth of the rows, are then put in order, in ranges spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.ordering import running_totals
from reviewlake.session import materialize

# Sketched places are off by at most 1/ACCURACY of a group's rows; brackets reach five times as far.
ACCURACY = 10_000
REACH = 5 / ACCURACY


def exact_quantiles(rows: DataFrame, group: Sequence[str], value: str, quantiles: dict[str, float],
                    whole: int = ACCURACY) -> DataFrame:
    """One row per group with a column for each of ``quantiles``: name to share.

    Quantile q of n sorted values lies at place q(n-1), counted from 0; between two values it
    is interpolated. Null values don't count, and a group without any has no row. There must
    be few groups (models, labels), as their brackets are broadcast. Groups of up to ``whole``
    rows are put in order entirely.
    """
    group = list(group)
    rows = rows.select(*group, F.col(value).alias("value")).where("value is not null")
    ends = [min(max(q + side, 0.0), 1.0) for q in quantiles.values() for side in (-REACH, REACH)]
    sketched = rows.groupBy(*group).agg(F.count("value").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"),
                                        F.percentile_approx("value", ends, ACCURACY).alias("ends"))
    small = F.col("n") <= whole
    brackets = materialize(sketched.select(*group, F.explode(F.array(*[
        F.struct(F.lit(name).alias("quantile"), (F.lit(q) * (F.col("n") - 1)).alias("place"),
                 F.when(small, F.col("least")).otherwise(F.col("ends")[2 * i]).alias("low"),
                 F.when(small, F.col("most")).otherwise(F.col("ends")[2 * i + 1]).alias("high"))
        for i, (name, q) in enumerate(quantiles.items())])).alias("bracket")).select(*group, "bracket.*"))

    key = [*group, "quantile"]
    near = rows.join(F.broadcast(brackets), [rows[c].eqNullSafe(brackets[c]) for c in group]).select(
        *[brackets[c] for c in key], "place", "value", "low", "high").where(F.col("value") <= F.col("high"))
    # Values below a bracket are only counted: they share one row, which comes first in order.
    counts = near.groupBy(*key, "place", F.greatest("value", "low").alias("value"), (F.col("value") >= F.col("low")).alias("inside")).agg(
        F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("above", F.col("inside").cast("int"))
    met = running_totals(counts, ["value", "above"], {"met": "count"}, partition_by=key, bounds="rows")
    at = [F.min(F.when(F.col("inside") & (F.col("met") > whole_place), F.col("value")))
          for whole_place in (F.floor("place"), F.ceil("place"))]
    found = met.groupBy(*key, "place").agg(at[0].alias("before"), at[1].alias("after"))
    part = F.col("place") - F.floor("place")
    return found.groupBy(*group).agg(*[
        F.max(F.when(F.col("quantile") == name, F.col("before") + part * (F.col("after") - F.col("before")))).alias(name)
        for name in quantiles])
