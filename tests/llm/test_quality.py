"""Quality scores on held-out made-up documents, and the network's slopes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import quality


def texts(rng: np.random.Generator, count: int):
    """Made-up prose; bad documents hold one passage of shouting or of repeated words somewhere."""
    words = np.array(["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(2000)])
    for i in range(count):
        text = rng.choice(words, rng.integers(20, 900)).tolist()
        bad = i % 4 == 0
        if bad:
            at = rng.integers(0, len(text))
            text[at:at] = [rng.choice(words)] * 60 if i % 8 else [w.upper() + "!!" for w in rng.choice(words, 60)]
        yield i, " ".join(text), int(not bad)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = list(texts(np.random.default_rng(2), 900))
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t, _ in rows], "doc_id long, text string, quality string, score int")
    return docs, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")


def test_held_out_documents(corpus):
    docs, labels = corpus
    network = quality.fit(docs, labels.filter("doc_id % 3 <> 1"))
    seen = docs.select("doc_id", quality.score(network, F.col("text")).alias("s")).join(labels, "doc_id").filter("doc_id % 3 = 1").collect()
    assert all(0 <= r.s <= 1 for r in seen)
    assert np.mean([(r.s >= 0.5) == r.quality for r in seen]) > 0.97


def test_odd_texts_and_missing_labels(spark, corpus):
    docs, labels = corpus
    odd = [None, "", " \n\t", "w" * 3_000_000, "one", "one", "a b " * 400_000]
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    network = quality.fit(docs, labels, per_label=50, most_passages=3)
    got = [r.s for r in table.select("doc_id", quality.score(network, F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[1] == got[2] and got[4] == got[5]
    assert table.limit(0).select(quality.score(network, F.col("text"))).count() == 0
    for few, expected in ((labels.filter("quality = 1"), 1.0), (labels.limit(0), 0.5)):
        constant = quality.fit(docs, few)
        assert {r.s for r in table.select(quality.score(constant, F.col("text")).alias("s")).collect()} == {expected}


def test_scores_do_not_depend_on_neighbouring_texts():
    rows = [t for _, t, _ in texts(np.random.default_rng(3), 40)] + ["", "x"]
    rng = np.random.default_rng(5)
    network = quality.train([rng.random((3, quality.WIDTH)) for _ in range(80)], np.arange(80) % 2.0, rounds=2)

    def score(some: list[str]) -> np.ndarray:
        raw = [t.encode() for t in some]
        return quality.score_block(network, np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64))

    assert score(rows) == pytest.approx(np.concatenate([score([t]) for t in rows]), abs=1e-9)
