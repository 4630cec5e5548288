"""Removal of repeated passages against a brute-force version on small documents."""

from __future__ import annotations

import random
import re

import pytest

from reviewlake.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, symbol string, start string"


def brute_force(rows, window):
    """Every window of every document, in order of doc_id."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(window)}
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
        seen.update(windows)
    return out


def made_up_documents(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.choice((1, 1, 2, 3))
    passages = [[word() for _ in range(rng.choice((49, 50, 51, 60, 120)))] for _ in range(8)]
    passages += [["x"] * 70, ["x"] * 55, ["p", "q"] * 40, ["é ü", "\U0001F600"] * 30]
    texts = [None, "", " \t\n", "one"]
    for _ in range(60):
        parts = [[word() for _ in range(rng.randrange(30))] for _ in range(4)]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(len(parts)), rng.choice(passages))
        texts.append(rng.choice((" ", "\n", " \t ")).join(w for p in parts for w in p))
    texts += texts[10:20] + [" ".join(passages[0])] * 3
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, "z", None) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, 50).collect()}
    assert got == brute_force(rows, 50)


def test_short_windows_and_empty_table(spark):
    rows = made_up_documents(7)
    docs = spark.createDataFrame([(i, t, "z", None) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, 23).collect()}
    assert got == brute_force(rows, 23)
    assert remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(docs, 5)


def test_windows_with_half_a_hash_in_common_stay(spark):
    shared = " ".join(f"w{i}" for i in range(48))
    # Made-up texts whose only windows differ, though the upper 32 bits of their hashes are equal.
    texts = [f"a{i} {shared} b{i}" for i in (28071, 35768, 127291, 159262)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.kept_text for r in remove_repeats(docs, 50).collect()} == dict(enumerate(texts))
