"""Secret rules against Python's matcher, and the trigram queries derived from them.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reviewlake.llm import secret_scan
from reviewlake.llm.spans import joined


PATTERNS = {"assign": secret_scan.RULES[0].pattern, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}


def plain(text):
    found = [(m.start(), rank, m.end(), r.kind) for rank, r in enumerate(secret_scan.RULES)
             for m in re.finditer(PATTERNS[r.kind], text or "", re.ASCII) if len(m[r.group]) >= r.least]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_trigram_queries():
    query = secret_scan.trigram_query
    assert query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert query("[0-9a-f]+") == frozenset()
    assert query("(abcd|xyz)+?q?") == {frozenset({"abc", "bcd"}), frozenset({"xyz"})}
    assert query("(abcd|x)") == frozenset()
    assert query("(abc)?x*") == frozenset()
    keys = query(secret_scan.RULES[0].pattern)
    assert frozenset({"tok", "oke", "ken"}) in keys and frozenset({"api", "pik", "ike", "key"}) in keys and len(keys) == 6


def test_scan_equals_plain_matching(spark):
    rng = random.Random(4)
    bits = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", "=", ":", " ", "  ", "'", '"', "abcd1234", "x/y+z=", "é", "\n", "AKIA",
            "ABCDEFGH12345678", "0123456789abcdef" * 2, "f00d", "\U0001F600", "ſecret"]
    texts = [None, "", *["".join(rng.choice(bits) for _ in range(rng.randrange(1, 25))) for _ in range(600)], "token=" * 3000, "ab" * 100_000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    got = {r.doc_id: r.s for r in secret_scan.scan(docs).select("doc_id", joined(F.col("spans")).alias("s")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert secret_scan.scan(docs.limit(0)).count() == 0
