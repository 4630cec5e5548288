"""Language identification: held-out accuracy on made-up languages, and odd texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm import language

SYLLABLES = {"aa": ["ba", "to", "ni", "re", "la"], "bb": ["sch", "un", "gen", "e", "ich"], "cc": ["\u0436\u0430", "\u043d\u043e", "\u0442\u0438"]}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(4, 40))]
        rows.append((i, " ".join(words).capitalize() + ".", lang, 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.fit(docs.filter("doc_id % 5 <> 0"))
    seen = docs.filter("doc_id % 5 = 0").select("lang", language.guess(model, F.col("text")).alias("g")).collect()
    assert sum(r.lang == r.g.lang for r in seen) > 0.98 * len(seen)
    assert all(r.g.accepted and 0 <= r.g.score <= 1 for r in seen)

    odd = spark.createDataFrame([(1, None, "aa", 0.0), (2, "", None, 0.0), (3, "12 !? \U0001F600", "aa", 0.0), (4, "\u65e5\u672c" * 40, "aa", 0.0),
                                 (5, "bato nire " * 40_000, None, 0.0)], docs.schema)
    got = {r.doc_id: r.g for r in odd.select("doc_id", language.guess(model, F.col("text")).alias("g")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 5)] == ["und", "und", "und", "aa"]
    assert not got[4].accepted and got[5].accepted
    kept = language.keep_known_languages(odd, model)
    assert kept.columns == docs.columns and [(r.doc_id, r.lang) for r in kept.collect()] == [(5, "aa")]


def test_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.fit(docs) is None
    assert language.keep_known_languages(docs, None).count() == 0


def test_unlearnt_language_of_the_same_script_is_rejected():
    rng = random.Random(3)

    def texts(syllables, n):
        return [" ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(10, 40))) for _ in range(n)]

    known = {lang: texts(SYLLABLES[lang], 100) for lang in ("aa", "bb")}
    held = {lang: texts(SYLLABLES[lang], 25) for lang in known}
    held["aa"].append("qxzvw kjqxw 0f3dcb7e19 zzqkv")  # made up: a labelled text that is not in its language
    model = language.train(known, held)

    def accepted(rows):
        docs = [r.encode() for r in rows]
        ends = np.cumsum([0, *map(len, docs)])
        return language.score_block(model, np.frombuffer(b"".join(docs), np.uint8), ends)[2]

    assert accepted(texts(SYLLABLES["aa"], 50) + texts(SYLLABLES["bb"], 50)).all()
    assert not accepted(texts(["ku", "mo", "pi", "du", "fe", "gan"], 50)).any()
