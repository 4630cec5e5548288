"""Writers and readers for job outputs: Parquet tables and headed CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


# What the CSV reader puts in for a field without quotes and text, to tell it from a quoted ''.
NO_VALUE = "\0no value\0"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A headed CSV folder; small result tables are written as one file."""
    df.coalesce(1).write.mode(mode).option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV folder back with the schema it was written with."""
    return spark.read.schema(schema).option("header", True).csv(path)


def read_text_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Headed CSV with free text: quoted fields may hold commas, doubled quotes, line
    breaks and padding; an empty field is null and a quoted empty one is ''. Records may
    run over lines, so each file is read by one task: deliver large feeds as many files."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", NO_VALUE).option("mode", "FAILFAST").csv(path))
