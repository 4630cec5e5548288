"""Ordering helpers: global row numbers without a single-task window, and top-k.

A window with no partition key runs in one task. ``global_row_number`` instead
cuts the ordering column into range buckets, numbers
rows inside each bucket in parallel, and adds each bucket's offset (the sizes of
all earlier buckets). Only the per-bucket counts, a table of ``groups x buckets``
rows, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    spark = df.sparkSession
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def _bucket_expr(df: DataFrame, lead: str, n_buckets: int, bounds: str,
                 value_range: tuple[float, float] | None) -> Column:
    """Order-preserving bucket number 0..n_buckets-1 of the numeric column ``lead``."""
    value = F.col(lead).cast("double")
    if n_buckets <= 1:
        bucket = F.lit(0)
    elif bounds == "quantile":
        # B-1 approximate quantiles, the only values that reach the driver (as a
        # range partitioner's sample would); for skewed ordering values.
        row = df.select(F.percentile_approx(value, [i / n_buckets for i in range(1, n_buckets)],
                                            10000).alias("b")).first()
        cuts = sorted(set(v for v in (row["b"] or []) if v is not None))
        cut_array = F.array(*[F.lit(float(v)) for v in cuts]) if cuts else F.array().cast("array<double>")
        bucket = F.size(F.filter(cut_array, lambda b: b <= value))
    else:
        # Equal-width ranges between the minimum and maximum, both scalar
        # subqueries of the same plan: no extra round trip to the driver.
        if value_range is not None:
            lo, hi = F.lit(float(value_range[0])), F.lit(float(value_range[1]))
        else:
            lo = df.select(F.min(value)).scalar()
            hi = df.select(F.max(value)).scalar()
        width = hi - lo
        bucket = F.when(width <= 0, F.lit(0)).otherwise(
            F.least(F.floor((value - lo) / width * F.lit(n_buckets)), F.lit(n_buckets - 1)))
    return bucket


def global_row_number(df: DataFrame, order_by: Sequence[str], name: str = "row_number",
                      partition_by: Sequence[str] = (), buckets: int | None = None,
                      bounds: str = "range", value_range: tuple[float, float] | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row ordered by ``order_by``
    (ascending), restarting within each ``partition_by`` group.

    The first ordering column must be numeric. ``bounds="range"`` cuts its
    [min, max] into equal widths, right for ids and hashes; ``bounds="quantile"``
    cuts at approximate quantiles for skewed values. A known ``value_range``
    (such as the range of a hash) skips the min/max pass. ``partition_by`` must have few
    distinct values (a label, a model name): the offsets table holds one row per
    group and bucket and is broadcast. Rows that tie on every ordering column get
    distinct but arbitrary numbers, so callers end the ordering with a unique key.
    """
    order_by = list(order_by)
    partition_by = list(partition_by)
    lead = order_by[0]
    bucket = _bucket_expr(df, lead, _bucket_count(df, buckets), bounds, value_range)
    with_bucket = df.withColumn("_bucket", bucket.cast("int"))
    local = with_bucket.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)))
    counts = with_bucket.groupBy(*partition_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition_by, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), on=[*partition_by, "_bucket"])
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_by``, numbered 1..k.

    ``row_number() <= k`` lets Spark plan a per-group limit before the shuffle
    (``WindowGroupLimit``), so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k) \
        .withColumn(rank_name, F.col(rank_name).cast("int"))


def _row_ranges(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str], n_buckets: int) -> DataFrame:
    """Cut the rows into ranges of all ordering columns, so that rows which tie on the
    first one are split by the others. Stored once: the cuts come from a sample, and a
    second run could place them elsewhere."""
    ranges = df.repartitionByRange(n_buckets, *partition_by, *order_by)
    return materialize(ranges.withColumn("_bucket", F.spark_partition_id()))


def running_totals(df: DataFrame, order_by: Sequence[str], sums: dict[str, str],
                   partition_by: Sequence[str] = (), buckets: int | None = None,
                   value_range: tuple[float, float] | None = None, bounds: str = "range") -> DataFrame:
    """Add inclusive running sums ``{out: column}`` in ``order_by`` order (ascending,
    first column numeric) within each ``partition_by`` group.

    Same plan as ``global_row_number``: sums inside order-preserving buckets in
    parallel, plus each bucket's offset from a small broadcast table. Rows that
    tie on every ordering column should not occur (order by a unique key).
    ``bounds="rows"`` cuts by all ordering columns, right where one leading value
    may be that of very many rows.
    """
    order_by = list(order_by)
    partition_by = list(partition_by)
    n_buckets = _bucket_count(df, buckets)
    if bounds == "rows":
        with_bucket = _row_ranges(df, order_by, partition_by, n_buckets)
    else:
        with_bucket = df.withColumn("_bucket", _bucket_expr(df, order_by[0], n_buckets, bounds, value_range).cast("int"))
    within = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = with_bucket
    for out, col in sums.items():
        local = local.withColumn(out, F.sum(col).over(within))
    totals = with_bucket.groupBy(*partition_by, "_bucket").agg(
        *[F.sum(col).alias(f"_t_{out}") for out, col in sums.items()])
    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition_by, "_bucket", *[
        F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in sums])
    joined = local.join(F.broadcast(offsets), on=[*partition_by, "_bucket"])
    for out in sums:
        joined = joined.withColumn(out, F.col(out) + F.col(f"_o_{out}")).drop(f"_o_{out}")
    return joined.drop("_bucket")
