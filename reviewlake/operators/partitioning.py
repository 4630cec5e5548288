"""Partition sizing for CPU-heavy per-row stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

SETTING = "reviewlake.scan.partitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal ``df`` over ``partitions`` tasks, or as many as the session's
    ``reviewlake.scan.partitions`` says. Without either it stays as it is.

    For small tables stored as one row group, which a single task would scan; tables
    of many files need no such shuffle.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SETTING, "0"))
    return df.repartition(partitions) if partitions else df
