"""Browsing sessions: equal to a batch version, whatever the order of arrival, and after restarts."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlake.plans import streams, streams_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(streams.browse_sessions(spark, folder), duck(folder), streams_sql.BROWSE_SESSIONS)


def test_any_order_and_restarts(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/browse_log.parquet")
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    # Every third event comes with the same file, so that files cut sessions apart; the last comes twice.
    for number, part in enumerate((2, 0, 1, 1)):
        pq.write_table(table.take(list(range(part, table.num_rows, 3))), feed / f"{number}.parquet")
        if number != 1:
            found = streams.browse_sessions(spark, sf001, out=out, source=str(feed), max_files_per_trigger=1)
    assert_same(found, duck(sf001), streams_sql.BROWSE_SESSIONS)
    assert_same(streams.browse_sessions(spark, sf001, out=out, source=str(feed)), duck(sf001), streams_sql.BROWSE_SESSIONS)


def test_late_events_join_sessions_over_midnights(spark, tmp_path):
    start = datetime.datetime(2024, 5, 1, 23, 50, tzinfo=datetime.timezone.utc)
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    schema = pa.schema([("event_id", pa.int64()), ("user_id", pa.int64()), ("item_id", pa.int64()), ("action", pa.string()),
                        ("seen_at", pa.timestamp("us", tz="UTC"))])

    def deliver(name: str, events: list[tuple[int, float, str]]) -> list[tuple]:
        rows = [dict(zip(schema.names, (i, 1, i % 2, action, start + datetime.timedelta(minutes=after)))) for i, after, action in events]
        pq.write_table(pa.Table.from_pylist(rows, schema), feed / f"{name}.parquet")
        found = streams.browse_sessions(spark, "", out=out, source=str(feed)).orderBy("session_start").collect()
        return [((r["session_start"].timestamp() - start.timestamp()) / 60, (r["session_end"].timestamp() - start.timestamp()) / 60,
                 r["events"], r["items"], r["purchases"]) for r in found]

    # Made up for the test: two days of looks half an hour apart, with one missing.
    steps = [n for n in range(100) if n != 50]
    assert deliver("a", [(n, 30 * n, "view") for n in steps]) == [(0, 1470, 50, 2, 0), (1530, 2970, 49, 2, 0)]
    # A second too late to belong to the last session; another action than a purchase.
    assert deliver("b", [(200, 3000 + 1 / 60, "Purchase")])[2:] == [(pytest.approx(3000 + 1 / 60), pytest.approx(3000 + 1 / 60), 1, 1, 0)]
    assert deliver("c", [(50, 1500, "purchase")])[0] == (0, 2970, 100, 2, 1)
    # The last day alone is reached, but its session began two days before. Same moment as a stored event.
    assert deliver("d", [(201, 2970, "view"), (202, 2985, "purchase")]) == [(0, pytest.approx(3000 + 1 / 60), 103, 2, 2)]
