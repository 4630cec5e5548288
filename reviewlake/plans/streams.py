"""Streaming jobs over the interaction feed of a table folder.

Each job runs its stream to completion (``availableNow``), so it returns the
same table a long-running deployment would hold at that point; rerunning with
the same ``out`` folder resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import recommend as rec
from reviewlake.plans.recommend import context
from reviewlake.session import materialize, output_dir
from reviewlake.sources.tables import table_path
from reviewlake.streaming import interactions as feed
from reviewlake.streaming import refresh, sessions


def _source(data_dir: str, table: str = "interaction_log") -> str:
    # A file stream source lists a folder or a glob; the glob picks the one table
    # file out of the folder of tables.
    return table_path(data_dir, table).removesuffix(".parquet") + ".[p]arquet"


def ingest_interactions(spark: SparkSession, data_dir: str, out: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every distinct event of the feed, with client and arrival times, to
    a durable interaction table; return the table."""
    out = out or output_dir(spark, "ingest_interactions")
    feed.run_new_events(spark, source or _source(data_dir), f"{out}/interactions", f"{out}/_checkpoint",
                        max_files_per_trigger=max_files_per_trigger)
    return feed.events_table(spark, f"{out}/interactions")


def stream_interaction_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct events per delivered type, plus the total."""
    out = out or output_dir(spark, "stream_interaction_counts")
    feed.run_new_events(spark, source or _source(data_dir), f"{out}/events", f"{out}/_checkpoint",
                        lambda events, batch: feed.write_version(feed.type_counts(events), f"{out}/counts", batch),
                        max_files_per_trigger)
    counts = feed.committed_rows(spark, f"{out}/counts")
    return feed.with_total(counts.groupBy("interaction_type").agg(F.sum("events").alias("events")))


def stream_seen_items(spark: SparkSession, data_dir: str, out: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (user, item) touched in the feed: distinct events, first and last arrival."""
    out = out or output_dir(spark, "stream_seen_items")
    feed.run_new_events(spark, source or _source(data_dir), f"{out}/events", f"{out}/_checkpoint",
                        lambda events, batch: feed.write_version(feed.pair_activity(events), f"{out}/pairs", batch),
                        max_files_per_trigger)
    return feed.committed_rows(spark, f"{out}/pairs").groupBy("user_id", "item_id").agg(
        F.sum("events").alias("events"), F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"))


def refresh_recommendations_stream(spark: SparkSession, data_dir: str, k: int = 10, out: str | None = None,
                                   source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """On every micro-batch, recompute the top-k model list of each user who
    interacted, excluding reviewed and touched catalog items, and store it as a
    new version; return each user's latest committed list."""
    out = out or output_dir(spark, "refresh_recommendations_stream")
    ctx = context(spark, data_dir)
    reviewed = materialize(rec.reviewed_items(ctx.users, ctx.catalog, ctx.clean))
    touched_table, recs_table = f"{out}/touched", f"{out}/recs"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select("user_id", "item_id").distinct()
        feed.write_version(pairs, touched_table, batch_id)
        active = pairs.select("user_id").distinct().join(ctx.users.select("user_id"), on="user_id", how="left_semi")
        touched = (feed.committed_rows(spark, touched_table, before=batch_id + 1)
                   .join(active, on="user_id", how="left_semi")
                   .join(ctx.catalog.select("item_id"), on="item_id", how="left_semi")
                   .select("user_id", "item_id"))
        seen = reviewed.join(active, on="user_id", how="left_semi").unionByName(touched).distinct()
        users = ctx.users.join(active, on="user_id", how="left_semi")
        scored = rec.users_with_exclusions(users, seen, ctx.catalog_size)
        lists = rec.mf_top_k(scored, ctx.catalog, k, ctx.g, exclude="exclude")
        feed.write_version(lists, recs_table, batch_id)

    feed.run_new_events(spark, source or _source(data_dir), f"{out}/events", f"{out}/_checkpoint", on_batch,
                        max_files_per_trigger)
    return refresh.latest_per_key(spark, recs_table, ["user_id"]).select("user_id", "rank", "item_id", "score")


def online_model_update(spark: SparkSession, data_dir: str, lr: float = 1e-4, out: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch of labelled rate events (a rating of 4 or more is
    positive), one sign-scaled gradient step on the touched user and item
    factors, stored as a new model version of changed rows; return the current
    model (kind, id, version, factors, bias), version 0 being the stored one."""
    from reviewlake.plans.recommend import global_bias
    from reviewlake.sources import tables
    out = out or output_dir(spark, "online_model_update")
    g = global_bias(spark, data_dir)
    base_users = tables.user_factors(spark, data_dir).select("user_id", "factors", "bias")
    base_items = tables.item_factors(spark, data_dir).select("item_id", "factors", "bias")
    users_table, items_table, loss_table = f"{out}/users", f"{out}/items", f"{out}/losses"

    def current(base: DataFrame, table: str, key: str, before: int | None = None) -> DataFrame:
        deltas = feed.committed_rows(spark, table, before)
        model = base.withColumn("version", F.lit(-1).cast("long"))
        if deltas is not None:
            model = model.unionByName(deltas.select(key, "factors", "bias", "version"))
        newest = model.groupBy(key).agg(F.max("version").alias("version"))
        return model.join(newest, on=[key, "version"]).drop("version")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = (batch.where((F.col("interaction_type") == "rate") & F.col("rating").isNotNull())
                    .select("user_id", "item_id", (F.col("rating") >= 4).cast("double").alias("label")))
        users = materialize(current(base_users, users_table, "user_id", batch_id))
        items = materialize(current(base_items, items_table, "item_id", batch_id))
        gu, gi, loss = refresh.mf_gradients(labelled, users, items, g)
        feed.write_version(refresh.sign_step(users, gu, "user_id", lr), users_table, batch_id)
        feed.write_version(refresh.sign_step(items, gi, "item_id", lr), items_table, batch_id)
        feed.write_version(loss, loss_table, batch_id)

    feed.run_new_events(spark, source or _source(data_dir), f"{out}/events", f"{out}/_checkpoint", on_batch,
                        max_files_per_trigger)
    users = current(base_users, users_table, "user_id")
    items = current(base_items, items_table, "item_id")

    def versioned(model: DataFrame, base: DataFrame, key: str, table: str) -> DataFrame:
        deltas = feed.committed_rows(spark, table)
        if deltas is not None:
            latest = deltas.groupBy(key).agg((F.max("version") + 1).alias("version"))
        else:
            latest = base.select(key).where(F.lit(False)).withColumn("version", F.lit(0).cast("long"))
        return model.join(latest, on=key, how="left").select(
            F.lit("user" if key == "user_id" else "item").alias("kind"), F.col(key).alias("id"),
            F.coalesce("version", F.lit(0)).cast("long").alias("version"), "factors", "bias")

    return versioned(users, base_users, "user_id", users_table).unionByName(
        versioned(items, base_items, "item_id", items_table))


def browse_sessions(spark: SparkSession, data_dir: str, out: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Browsing sessions, which end when a user pauses for more than 30 minutes: when each began
    and ended, its events, the different products looked at, and purchases.

    The stored table (``sessions``) is current after every micro-batch; late events extend
    sessions or join two into one.
    """
    out = out or output_dir(spark, "browse_sessions")
    sessions.run_sessions(spark, source or _source(data_dir, "browse_log"), f"{out}/events", f"{out}/sessions",
                          f"{out}/_checkpoint", max_files_per_trigger=max_files_per_trigger)
    return sessions.current_sessions(spark, f"{out}/sessions").select(
        "user_id", "session_start", "session_end", "events", F.size("items").cast("long").alias("items"), "purchases")
