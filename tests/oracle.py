"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["product_reviews", "user_factors", "item_factors", "model_meta", "interaction_log",
          "rec_requests", "model_predictions", "epoch_log", "sentiment_lexicon", "browse_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def assert_same(spark_df, con, sql: str, places: int = 6, tol: float = 1e-6):
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, f"columns differ: {names} != {columns}"
    want = [tuple(r) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g = sorted((tuple(_norm(v, 12) for v in r) for r in got), key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    w = sorted((tuple(_norm(v, 12) for v in r) for r in want), key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
