"""Personal data: fixed patterns against Python's matcher, learnt contexts and redaction.

All names, numbers and addresses here are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reviewlake.llm.personal_data import KINDS, personal_spans, redact
from reviewlake.llm.spans import joined

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if valid(k, m[0]))


def texts():
    rng = random.Random(2)
    bits = ["a.b@c.de", "x@y", "@", "1.2.3.4", "256.1.1.1", "007.0.0.1", ".", "-", " ", " ", "é", "\U0001F600", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+49 (30) 123-4567", "+1", "+", "12", "9", "word", "\n", "_", "(", ")", "a@b.c.@d.e.f"]
    out = [None, "", " "] + ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    return [*out, "1 " * 60_000, "a" * 50_000 + "@" + "b.c" * 30_000, "1." * 50_000, "+1" * 20_000]


def test_fixed_patterns_equal_plain_matching(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, kind string, start int")
    got = {r.doc_id: r.base for r in personal_spans(docs).select("doc_id", joined(F.col("base")).alias("base")).collect()}
    assert got == {i: plain(t) for i, t in rows}
    assert personal_spans(docs.limit(0)).count() == 0


def test_contexts_find_unseen_identifiers(spark):
    rows = [f"Logged at host: 10.0.{i}.7 today" for i in range(20)]
    rows += ["Logged at host: 300.1.2.3 today", "Section 300.1.2.3 of the law", "Logged at host: none", "host: 10.0.1.7"]
    found = personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    spans = {r.doc_id: (r.base, r.spans) for r in found.select("doc_id", joined(F.col("base")).alias("base"), joined(F.col("spans")).alias("spans")).collect()}
    assert spans[3] == ("ip:16:24", "ip:16:24")
    assert spans[20] == ("", "ip:16:25")
    assert spans[21] == spans[22] == ("", "")


def test_contexts_find_every_kind(spark):
    cards = [n for n in range(1000, 1200) if luhn(f"411111111111{n}")]
    kinds = {"email": ("ann{}@mail.example", range(10, 30), "ann7@localhost.é"), "ip": ("10.0.{}.7", range(20), "300.1.2.3"),
             "card": ("4111 1111 1111 {}", cards, "4111.1111.1111.1111"), "phone": ("+1 (017) 555-77{}", range(10, 30), "(017) 555-7713")}
    rows, expected = [], []
    for kind, (seed, numbers, unseen) in kinds.items():
        for before in ("Contact: ", "reach\n", "key:", "\u0441\u0432\u044f\u0437\u044c - "):
            rows += [f"See {before}{seed.format(n)}, please" for n in numbers] + [f"See {before}{unseen}, please", f"Chapter {unseen}, please"]
            start = len("See " + before)
            expected += [(len(rows) - 2, "", f"{kind}:{start}:{start + len(unseen)}"), (len(rows) - 1, "", "")]
    found = personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    found = found.select("doc_id", joined(F.col("base")).alias("base"), joined(F.col("spans")).alias("spans"))
    assert sorted(tuple(r) for r in found.collect() if r.doc_id in {e[0] for e in expected}) == expected


def test_redaction(spark):
    rows = [(1, "é Mail a@b.cd or 10.0.0.1, +49 30 1234567.", None, "x"), (2, None, 3, None), (3, "", 0, "y"), (4, "clean \U0001F600", 7, "z"),
            (5, "+49 4111 1111 1111 1111 a@b.cd", 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = {r.doc_id: r.text for r in redact(docs).collect()}
    assert got == {1: "é Mail [EMAIL] or [IP], [PHONE].", 2: None, 3: "", 4: "clean \U0001F600", 5: "+49 4111 1111 1111 1111 [EMAIL]"}
    assert redact(docs).columns == docs.columns


def test_ordinary_numbers_are_no_cards(spark):
    cards = [n for n in range(1000, 1600) if luhn(f"411111111111{n}")][:40]
    rows = [f"They paid with the card 411111111111{n}." for n in cards]
    rows += ["He sold the card 12345 to them.", "The card 1000000 was the last.", "See the card 4111111111111112.", "Take the card 4111 1111 1111 1112."]
    found = personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.select("doc_id", joined(F.col("spans")).alias("spans")).collect()}
    assert all(spans[i] == "card:24:40" for i in range(len(cards)))
    assert [spans[i] for i in range(len(cards), len(rows))] == [""] * 4


def test_articles_introduce_nothing(spark):
    rows = [f"The host is in the rack near the 10.0.{i}.7 machine" for i in range(30)] + ["The text is in the 300.1.2.3 section"]
    found = personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert [r.n for r in found.select(F.size("spans").alias("n")).collect()].count(0) == 1
