"""Browsing sessions, kept current from a stream of events however late they arrive.

A batch's events are first gathered into short visits, which then join the stored sessions
that they touch. Stored sessions lie in a folder per day of their start. A batch reads only
the days that its visits can reach and writes these days anew as one version, followed by a
commit marker; the newest committed version of every day is the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.sources.tables import BROWSING_SCHEMA
from reviewlake.streaming.interactions import read_existing, run_available

SESSION_SCHEMA = ("user_id long, session_start timestamp, session_end timestamp, events long, purchases long, "
                  "items array<long>, day date")
EVENT_SCHEMA = "event_id long, user_id long, item_id long, action string, seen_at timestamp, batch long, day date"
# Days that a version replaced: whether any session starts there, and over how many midnights the longest one runs.
MARK_SCHEMA = "version long, day date, filled boolean, midnights int"


def _day(time: str):
    """The UTC day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def visits(events: DataFrame, pause: int) -> DataFrame:
    """Events gathered by user and stretches of ``pause`` seconds, which no session boundary can
    divide. Very active users are combined before the shuffle."""
    stretch = F.floor(F.unix_micros("seen_at") / (pause * 1_000_000))
    return events.groupBy("user_id", stretch.alias("stretch")).agg(
        F.min("seen_at").alias("session_start"), F.max("seen_at").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "purchase").alias("purchases"), F.collect_set("item_id").alias("items")).drop("stretch")


def join_visits(stored: DataFrame, new: DataFrame, pause: int) -> DataFrame:
    """Sessions after new visits: those at most ``pause`` seconds apart become one."""
    columns = ["user_id", "session_start", "session_end", "events", "purchases", "items"]
    both = stored.select(*columns, F.lit(0).alias("new")).unionByName(new.select(*columns, F.lit(1).alias("new")))
    in_time = Window.partitionBy("user_id").orderBy("session_start", "session_end", "new")
    so_far = F.max(F.unix_micros("session_end")).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("session_start") - so_far > pause * 1_000_000, F.lit(True))
    numbered = both.withColumn("apart", apart.cast("int")).withColumn(
        "session", F.sum("apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return joined.select(*columns, _day("session_start").alias("day"))


def _newest(spark: SparkSession, table: str, before: int | None) -> list:
    """For each day its newest committed mark (below version ``before``)."""
    marks = read_existing(spark, f"{table}/_commits/*", MARK_SCHEMA)
    if marks is None:
        return []
    if before is not None:
        marks = marks.where(F.col("version") < before)
    return marks.groupBy("day").agg(F.max_by(F.struct("version", "filled", "midnights"), "version").alias("mark")).select("day", "mark.*").collect()


def _read_days(spark: SparkSession, table: str, marks: list) -> DataFrame:
    paths = [f"{table}/version={m['version']}/day={m['day']}" for m in marks if m["filled"]]
    if not paths:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.schema(SESSION_SCHEMA).option("basePath", table).parquet(*paths)


def current_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All sessions as of the last committed batch."""
    return _read_days(spark, table, _newest(spark, table, None))


def update_sessions(events: DataFrame, table: str, version: int, pause: int) -> None:
    """Join new events to the stored sessions, as one version that replaces the days concerned."""
    spark = events.sparkSession
    new = visits(events, pause)
    marks = _newest(spark, table, version)
    midnights = max((m["midnights"] for m in marks), default=0)
    reach = F.expr(f"INTERVAL {pause} SECONDS")
    within = new.select((F.col("session_start") - reach).alias("since"), (F.col("session_end") + reach).alias("until")).select(
        F.explode(F.sequence(F.date_sub(_day("since"), midnights), _day("until"))).alias("day"))
    days = {r["day"] for r in within.distinct().collect()}
    if not days:
        return
    stored = _read_days(spark, table, [m for m in marks if m["day"] in days])
    own = f"{table}/version={version}"
    join_visits(stored, new, pause).write.mode("overwrite").partitionBy("day").parquet(own)
    longest = {r["day"]: r["midnights"] for r in spark.read.schema(SESSION_SCHEMA).parquet(own).groupBy("day").agg(
        F.max(F.date_diff(_day("session_end"), "day")).alias("midnights")).collect()}
    replaced = [(version, day, day in longest, longest.get(day, 0)) for day in sorted(days)]
    spark.createDataFrame(replaced, MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{table}/_commits/{version}")


def run_sessions(spark: SparkSession, source: str, log: str, table: str, checkpoint: str, pause: int = 1800,
                 max_files_per_trigger: int | None = None) -> None:
    """Take in all new files of the feed. An event counts once however often it is delivered:
    copies share the time at which the event was seen, so only those days of the log are compared."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.dropDuplicates(["event_id"]).withColumn("day", _day("seen_at"))
        stored = read_existing(spark, log, EVENT_SCHEMA)
        if stored is not None:
            days = [r["day"] for r in events.select("day").distinct().collect()]
            known = stored.where((F.col("batch") < batch_id) & F.col("day").isin(days)).select("event_id")
            events = events.join(known, on="event_id", how="left_anti")
        own = f"{log}/batch={batch_id}"
        events.write.mode("overwrite").partitionBy("day").parquet(own)
        update_sessions(spark.read.schema(EVENT_SCHEMA).parquet(own), table, batch_id, pause)

    reader = spark.readStream.schema(BROWSING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(source).writeStream.foreachBatch(on_batch), checkpoint)
