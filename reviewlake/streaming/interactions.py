"""Structured Streaming over the interaction feed.

The feed is read as a file stream with an explicit schema. Every micro-batch is
compared with the durable event log, so a re-delivered event counts once however
late it or its copy arrives: copies share their arrival time, which limits the
comparison to the log's days that occur in the batch. Each query keeps its
progress in its own checkpoint folder, so a stopped run resumes where it left off.

What a batch changes is written as version ``v``, then a commit marker for
``v``; readers take committed versions only, so a crash mid-write is never
visible and a replayed batch rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.sources.tables import INTERACTIONS_SCHEMA

# ISO-8601 date-time: 'T' or one space between date and time, optional seconds
# fraction, optional 'Z' or +-hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

LOG_SCHEMA = ("event_id long, user_id long, item_id long, interaction_type string, rating double, event_time timestamp, "
              "ingested_at timestamp, batch long, arrival_day date")
EVENT_COLUMNS = ["event_id", "user_id", "item_id", "interaction_type", "rating", "event_time", "ingested_at"]


def client_time(ts: Column) -> Column:
    """The client timestamp as an instant: offsets honoured, none means UTC;
    null when missing or not an ISO-8601 date-time."""
    ok = F.coalesce(ts.rlike(ISO_DATETIME), F.lit(False))
    iso = F.regexp_replace(ts, " ", "T")
    # No offset means UTC, whatever the session time zone.
    zoned = F.when(iso.rlike(r"(Z|[+-]\d{2}:\d{2})$"), iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(ok, F.try_to_timestamp(zoned))


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The interaction feed under ``source`` (a folder or glob of Parquet files)
    as a stream, with the explicit feed schema."""
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in INTERACTIONS_SCHEMA.fields])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def normalized(events: DataFrame) -> DataFrame:
    """Events as stored: fields kept as delivered, plus the parsed client time."""
    return events.withColumn("event_time", client_time(F.col("timestamp"))).select(*EVENT_COLUMNS)


def run_available(query_builder, checkpoint: str):
    """Start a stream with ``trigger(availableNow=True)`` and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table under ``path``, or None if nothing has been written there yet.
    Any other failure to read is raised."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_version(rows: DataFrame, table: str, version: int) -> None:
    """Write rows as one version, replacing an earlier attempt, and commit it."""
    rows.write.mode("overwrite").parquet(f"{table}/version={version}")
    rows.sparkSession.createDataFrame([(version,)], "version long").write.mode("overwrite").parquet(f"{table}/_commits/{version}")


def committed_rows(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of all committed versions (those below ``before``), with their ``version``;
    None if there are none."""
    marks = read_existing(spark, f"{table}/_commits/*")
    if marks is None or (before is not None and (marks := marks.where(F.col("version") < before)).isEmpty()):
        return None
    rows = spark.read.parquet(table).withColumn("version", F.col("version").cast("long"))
    if before is not None:
        rows = rows.where(F.col("version") < before)
    return rows.join(marks.distinct(), on="version", how="left_semi")


def events_table(spark: SparkSession, log: str) -> DataFrame:
    """All distinct events stored in an event log."""
    return spark.read.schema(LOG_SCHEMA).parquet(log).select(*EVENT_COLUMNS)


def run_new_events(spark: SparkSession, source: str, log: str, checkpoint: str,
                   handle: Callable[[DataFrame, int], None] | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Append every event not met before to the log, and pass each micro-batch's new
    events to ``handle``. A replayed batch is compared with earlier batches only."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        events = normalized(batch.dropDuplicates(["event_id"])).withColumn("arrival_day", F.to_date("ingested_at"))
        stored = read_existing(spark, log, LOG_SCHEMA)
        if stored is not None:
            days = [r[0] for r in events.select("arrival_day").distinct().collect()]
            known = stored.where((F.col("batch") < batch_id) & F.col("arrival_day").isin(days)).select("event_id")
            events = events.join(known, on="event_id", how="left_anti")
        own = f"{log}/batch={batch_id}"
        events.write.mode("overwrite").partitionBy("arrival_day").parquet(own)
        if handle:
            handle(spark.read.schema(LOG_SCHEMA).parquet(own).select(*EVENT_COLUMNS), batch_id)

    run_available(read_feed(spark, source, max_files_per_trigger).writeStream.foreachBatch(on_batch), checkpoint)


def type_counts(events: DataFrame) -> DataFrame:
    """Events per delivered interaction type (no normalization)."""
    return events.groupBy("interaction_type").agg(F.count(F.lit(1)).alias("events"))


def with_total(counts: DataFrame) -> DataFrame:
    """Per-type rows plus a row with null type holding the total."""
    total = counts.agg(F.sum("events").alias("events")).select(
        F.lit(None).cast("string").alias("interaction_type"), F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
    return counts.select("interaction_type", F.col("events").cast("bigint")).unionByName(total)


def pair_activity(events: DataFrame) -> DataFrame:
    """Per (user, item): events and first and last arrival."""
    return events.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"))
