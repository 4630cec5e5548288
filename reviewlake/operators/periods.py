"""Periods of steady level in the history of a measure, divided where its level shifts."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.workers import ship_by_value

ship_by_value(sys.modules[__name__])


def divide(count: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float = 3.0) -> list[int]:
    """First day of each period in the division of least cost.

    ``count``, ``total`` and ``squares`` are each day's number of values, their sum and their
    sum of squares. A division costs the squared deviations from its periods' means, plus
    ``penalty * variance * ln(n)`` for each period. Of divisions that cost the same, that of
    fewest periods holds, then that with the earliest changes.

    Prefix sums give the deviations of any period at once, so the best division from each day
    to the end follows from those of the later days: exact, in the square of the days.
    """
    # Around the overall mean, so that rounding stays small beside the deviations.
    mean = total.sum() / count.sum()
    n, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in
               (count, total - count * mean, squares - 2 * mean * total + count * mean * mean))
    days, spread = len(count), q[-1]
    if spread <= 1e-14 * squares.sum():
        return [0]
    price = penalty * spread / n[-1] * np.log(n[-1])
    same = 1e-9 * spread
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for day in range(days - 1, -1, -1):
        ends = slice(day + 1, days + 1)
        sums = s[ends] - s[day]
        costs = q[ends] - q[day] - sums * sums / (n[ends] - n[day]) + price + cost[ends]
        equal = np.flatnonzero(costs <= costs.min() + same)
        best = equal[np.argmin(periods[ends][equal])]
        cost[day], periods[day], following[day] = costs[best], periods[day + 1 + best] + 1, day + 1 + best
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def steady_periods(rows: DataFrame, key: str, day: str, value: str, penalty: float = 3.0) -> DataFrame:
    """Each key's periods of steady ``value``, numbered from 1: ``first_day``, ``last_day``,
    number of ``rows``, their ``mean`` and its ``change`` from the period before.

    Values are summed up by day first, so a task holds one row per day of a key, however many
    rows it has. Rows without key, day or value are left out.
    """
    known = rows.select(F.col(key).alias("key"), F.col(day).alias("day"), F.col(value).cast("double").alias("value")).dropna(subset=["key", "day"])
    # Values may be costly to derive: a filter on them would run before the sums and derive them twice.
    daily = known.groupBy("key", "day").agg(F.count("value").alias("count"), F.sum("value").alias("total"),
                                            F.sum(F.col("value") * F.col("value")).alias("squares")).where("count > 0")

    def periods(of_key: pd.DataFrame) -> pd.DataFrame:
        of_key = of_key.sort_values("day", ignore_index=True)
        starts = divide(*(of_key[c].to_numpy(float) for c in ("count", "total", "squares")), penalty)
        sums = np.add.reduceat(of_key[["count", "total"]].to_numpy(float), starts)
        mean = sums[:, 1] / sums[:, 0]
        return pd.DataFrame({
            "key": of_key["key"].iloc[0], "period": np.arange(1, len(starts) + 1), "first_day": of_key["day"].iloc[starts].to_numpy(),
            "last_day": of_key["day"].iloc[[*(np.array(starts[1:], int) - 1), len(of_key) - 1]].to_numpy(),
            "rows": sums[:, 0].astype(int), "mean": mean, "change": [None, *np.diff(mean)]})

    found = daily.groupBy("key").applyInPandas(periods, "key string, period int, first_day date, last_day date, rows long, mean double, change double")
    return found.withColumnRenamed("key", key)
