"""Hand-computed edge cases of the cleaning, feature and text steps."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from reviewlake.functions.text import clean_text, word_count
from reviewlake.operators import cleaning, text
from reviewlake.sources.tables import REVIEWS_SCHEMA


def _reviews(spark, rows):
    """Review rows made up for the test: (id, reviewer, product, rating, text, helpful, day_diff)."""
    full = [(i, u, a, o, t, None, h, d, None) for i, u, a, o, t, h, d in rows]
    return spark.createDataFrame(full, REVIEWS_SCHEMA)


def test_vote_parsing(spark):
    df = _reviews(spark, [(1, "u", "a", 5.0, "x", "[2, 5]", 1.0), (2, "u", "a", 5.0, "x", "[3]", 1.0),
                          (3, "u", "a", 5.0, "x", None, 1.0), (4, "u", "a", 5.0, "x", "oops", 1.0)])
    got = {r["review_id"]: (r["helpful_yes"], r["total_vote"]) for r in cleaning.with_votes(df).collect()}
    assert got == {1: (2, 5), 2: (3, 0), 3: (0, 0), 4: (0, 0)}


def test_median_fill_and_validity(spark):
    df = _reviews(spark, [(1, "u", "a", 1.0, "x", None, 10.0), (2, "u", "b", 5.0, " ", None, 20.0),
                          (3, "u", "c", 0.0, "x", None, None), (4, "u", "d", 6.0, "x", None, 1.0),
                          (5, "u", "e", None, "x", None, 1.0), (6, "u", "f", 4.0, "", None, 1.0),
                          (7, "u", "g", 4.0, "y", None, None)])
    clean = {r["review_id"]: r for r in cleaning.clean_reviews(df).collect()}
    assert sorted(clean) == [1, 2, 7]
    assert clean[7]["day_diff"] == pytest.approx(1.0)  # median of 10, 20, 1, 1, 1 over deduplicated rows
    wc = spark.range(1).select(word_count(F.lit(" ")).alias("w")).first()["w"]
    assert wc == 0


def test_ratings_of_equal_texts_are_copies(spark):
    texts = [("ab", "c"), ("a", "bc"), ("ab", None), ("ab", ""), ("ab:", ""), ("ab", "c"), ("ab", None)]  # made up for the test
    df = spark.createDataFrame([(i, "u", "a", 5.0, t, s, None, 1.0, None) for i, (t, s) in enumerate(texts)], REVIEWS_SCHEMA)
    clean = cleaning.clean_ratings(df)
    assert sorted(r["review_id"] for r in clean.collect()) == [0, 1, 2, 3, 4]
    keys = clean._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [", 1)[1].split("]", 1)[0]
    assert len(keys.split(", ")) == len(df.columns) - 2  # one digest stands for both texts


def test_first_seen_ids_and_surrogates(spark):
    df = _reviews(spark, [(1, "b", "x", 4.0, "t", "[123, 200]", 1.0), (2, "a", "x", 3.0, "t", None, 1.0),
                          (3, "b", "y", 2.0, "t", None, 1.0)])
    ids = {r["review_id"]: r["user_id"] for r in cleaning.encode_ids(df, "reviewerID", "user_id").collect()}
    assert ids == {1: 0, 2: 1, 3: 0}
    sur = {r["review_id"]: r["item_surrogate"] for r in cleaning.surrogate_ids(df).collect()}
    assert sur[1] == 4023


def test_cleaning_example_and_keywords(spark):
    row = spark.range(1).select(
        clean_text(F.lit("Great<br>Card! see www.x.io, a@b.c Café :)")).alias("c")).first()
    assert row["c"] == "greatcard! see caf"
    df = spark.createDataFrame([(1, "card fast card fast! the ok")], "review_id long, reviewText string")
    kws = [(r["keyword"], r["count"]) for r in text.review_keywords(df).orderBy("rank").collect()]
    assert kws == [("card", 2), ("fast", 1), ("fast!", 1)]


def test_cleaning_takes_linear_time(spark):
    """Made-up texts: one word of a million characters, and as many unclosed tags."""
    rows = [(1, "a" * 1_000_000), (2, "<" * 1_000_000), (3, "x <b>y</b> < z a@b.c @ q@")]
    df = spark.createDataFrame(rows, "id int, text string")
    start = time.perf_counter()
    got = {r["id"]: r["clean"] for r in df.select("id", clean_text(F.col("text")).alias("clean")).collect()}
    assert time.perf_counter() - start < 20
    assert got == {1: "a" * 1_000_000, 2: "", 3: "x y z q"}
