"""Raking: marginals meet their targets, and sampling follows the probabilities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import mixing


def test_marginals_and_sample(spark):
    rows = [(i, "w " * (1 + i % 7), ("a", "a", "b", None)[i % 4], ("en", "de")[i % 3 == 0], i) for i in range(6000)]
    rows += [(6001, None, "b", "en", 0), (6002, "", None, None, 0), (6003, "x | y", "b", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, weight int")
    topic = mixing.form_topic(F.col("text"))
    targets = {"source": spark.createDataFrame([("a", 0.3), ("b", 0.4), (None, 0.3)], "value string, share double")}
    plan = mixing.sampling_plan(docs, topic, exponent=1.0, share=0.5, targets=targets)
    marked = mixing.with_probabilities(docs, plan, topic)
    assert marked.count() == len(rows)
    tokens = mixing.tokens_of(F.col("text"))
    expected = {r.source: r.t for r in marked.groupBy("source").agg(F.sum(tokens * F.col("mix__.probability")).alias("t")).collect()}
    total = marked.agg(F.sum(tokens)).first()[0]
    assert sum(expected.values()) == pytest.approx(total / 2, rel=1e-6)
    assert expected["a"] == pytest.approx(0.15 * total, rel=0.01)
    drawn = {r.source: r.t for r in marked.filter("mix__.sampled").groupBy("source").agg(F.sum(tokens).alias("t")).collect()}
    assert all(drawn[k] == pytest.approx(v, rel=0.08) for k, v in expected.items())
    kept = mixing.sample_to_targets(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert mixing.sample_to_targets(docs).count() == 0
