"""Every step that returns documents keeps rows and columns whole, whatever they hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import language, mixing, personal_data, repeats, simhash
from reviewlake.llm.vector_groups import vector_groups

# Names that the steps use themselves, beside one that has to be quoted.
CLASHING = ["kept_id", "in_doc", "in_text", "personal", "guess", "mix", "mix__", "source__", "lang__", "topic__", "weight", "a.b"]


def _known(docs):
    return language.keep_known_languages(docs, language.fit(docs))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; rows without an id, without anything else, and one row three times."""
    rows = [(i, f"the brown dog {'runs over ' * i}the farm, write to a{i}@b.cd", "en", "web", 9) for i in range(1, 20)]
    rows += [(None, "the dog writes to x@y.zz over the farm", "en", "web", 9), (None,) * 5, rows[4], rows[4], (30, "", None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *[F.lit(name).alias(name) for name in CLASHING])


@pytest.mark.parametrize("step", [_known, simhash.drop_near_duplicates, personal_data.redact, mixing.sample_to_targets])
def test_columns_of_any_name_and_empty_tables(docs, step):
    kept = step(docs)
    assert kept.columns == docs.columns
    assert all(r[name] == name for r in kept.collect() for name in CLASHING)
    assert step(docs.limit(0)).count() == 0


def test_redaction_covers_rows_without_id_and_repeated_rows(docs):
    texts = [r.text for r in personal_data.redact(docs).collect()]
    assert len(texts) == docs.count()
    assert not any("@" in t for t in texts if t)


def test_documents_without_id_stay(spark, docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.filter("doc_id is null").count() == 2
    long = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(None, long), (None, long), (1, long), (2, long), (2, long)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(table).collect()) == [(0, 0), (0, 0), (1, 0), (2, 60), (2, 60)]


def test_vectors_without_id_are_left_out(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.1]), (3, [-1.0, 2.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3)}
