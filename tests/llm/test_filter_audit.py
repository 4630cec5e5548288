"""The filter audit against applying every order to every document."""

from __future__ import annotations

import re
from itertools import permutations

from reviewlake.llm.filter_audit import audit


def fails(doc: tuple, docs: list[tuple]) -> str:
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": any(c in text for c in "#$%&*|"), "E": doc[0] is not None and any(o[0] is not None and o[0] < doc[0] and (o[1] or "") == text for o in docs)}
    return "".join(k for k, v in found.items() if v)


def test_every_order_and_step(spark):
    long = " ".join(f"wörd{i}" for i in range(240))
    texts = [long, long, long + " # ", "a b " * 150, "A B " * 150, "\t\x0b one\x00two   three ", "", None, long.upper(), "x $", long + " é", "a " * 99 + long,
             " ".join(f"w{i}" for i in range(199)), " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i % 100}" for i in range(200)), "AAA" + "a" * 97, "AAAA" + "a" * 96]
    docs = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts * 3)]
    docs += [(None, long, "en"), (None, long, "en"), docs[0], docs[0], docs[18], (99, None, None)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 40, 2)] + [(1, None, 1), (2, 0, 0), (2, 1, 1), (None, 1, 1), (777, 1, 1)]
    good, toxic = ({d for d, *marks in labels if d is not None and marks[k] == 1} for k in (0, 1))
    table = spark.createDataFrame([(*d, "x", 7) for d in docs], "doc_id long, text string, lang string, digest string, good int")
    got = {(r.part, r.filter_order, r.step): r for r in audit(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert len(got) == 3 * 120 * 5
    for part in ("en", "de", ""):
        rows = [(d[0], fails(d, docs)) for d in docs if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone, row = [r for r in left if name in r[1]], got[part, order, step]
                left = [r for r in left if name not in r[1]]
                total[name] += len(gone)
                assert (row.kept, row.removed) == (len(left), len(gone))
                assert row.redundant == sum(name in f for _, f in rows) - len(gone)
                assert row.unique_fails == sum(f == name for _, f in rows)
                assert (row.good_lost, row.toxic_lost) == (sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone))
        assert all(got[part, o, s].shapley == total[o[s - 1]] for p, o, s in got if p == part)
    assert audit(table.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
