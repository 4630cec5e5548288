"""Streaming jobs: final tables equal the batch result, also across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewlake.plans import streams, streams_sql
from tests.oracle import assert_same, duck

CASES = [
    (streams.ingest_interactions, streams_sql.INGEST_INTERACTIONS),
    (streams.stream_interaction_counts, streams_sql.STREAM_INTERACTION_COUNTS),
    (streams.stream_seen_items, streams_sql.STREAM_SEEN_ITEMS),
    (streams.refresh_recommendations_stream, streams_sql.REFRESH_RECOMMENDATIONS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


def _split_feed(data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copy the feed into ``parts`` files in arrival order, in a new folder."""
    table = pq.read_table(os.path.join(data_dir, "interaction_log.parquet"))
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(feed_dir, f".part-{i:03d}.staged")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return feed_dir, staged


def _publish(staged: list[str], feed_dir: str) -> None:
    for path in staged:
        os.rename(path, os.path.join(feed_dir, os.path.basename(path)[1:].replace(".staged", ".parquet")))


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_restart_equals_batch(spark, sf01, job, sql):
    feed_dir, staged = _split_feed(sf01, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    _publish(staged[:2], feed_dir)
    job(spark, sf01, out=out, source=feed_dir, max_files_per_trigger=1)
    _publish(staged[2:], feed_dir)
    final = job(spark, sf01, out=out, source=feed_dir, max_files_per_trigger=1)
    assert_same(final, duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_newest_files_first_lose_nothing(spark, sf001, job, sql):
    feed_dir, staged = _split_feed(sf001, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for path in reversed(staged):
        _publish([path], feed_dir)
        final = job(spark, sf001, out=out, source=feed_dir, max_files_per_trigger=1)
    assert_same(final, duck(sf001), sql)


def test_online_update_moves_touched_factors(spark, sf01):
    model = streams.online_model_update(spark, sf01)
    users = spark.read.parquet(f"{sf01}/user_factors.parquet")
    items = spark.read.parquet(f"{sf01}/item_factors.parquet")
    assert model.where(F.col("kind") == "user").count() == users.count()
    assert model.where(F.col("kind") == "item").count() == items.count()
    changed = model.where(F.col("version") > 0)
    assert changed.count() > 0
    base = users.select(F.col("user_id").alias("id"), F.col("bias").alias("b0"))
    moved = changed.where(F.col("kind") == "user").join(base, "id")
    # One sign-scaled step moves each bias by at most the learning rate.
    assert moved.where(F.abs(F.col("bias") - F.col("b0")) > 1e-4 + 1e-9).count() == 0
    assert moved.where(F.col("bias") != F.col("b0")).count() > 0
