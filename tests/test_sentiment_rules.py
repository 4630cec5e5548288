"""Hand-computed cases of the lexicon scorers and word-list hits."""

from __future__ import annotations

import math

import pytest

from reviewlake.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from reviewlake.operators import sentiment as S

# A tiny lexicon made up for these tests.
LEXICON_ROWS = [
    ("good", "word", 0.5, 0.6, 2.0, None),
    ("bad", "word", -0.7, 0.4, -2.5, None),
    ("very", "intensifier", None, None, None, 1.3),
    ("not", "negator", None, None, None, -0.5),
]


@pytest.fixture(scope="module")
def lex(spark):
    df = spark.createDataFrame(LEXICON_ROWS, "word string, kind string, polarity double, subjectivity double, "
                                             "valence double, modifier double")
    return S.load_lexicon(df)


def _score(spark, lex, texts, method):
    df = spark.createDataFrame(list(enumerate(texts)), "review_id long, reviewText string")
    return {r["review_id"]: r for r in S.score_reviews(df, lex, method=method).collect()}


def test_polarity_rules(spark, lex):
    rows = _score(spark, lex, ["Very good", "not good", "good bad", "nothing here", "good!", None], "polarity")
    assert rows[0]["polarity"] == pytest.approx(0.65)
    assert rows[1]["polarity"] == pytest.approx(-0.25)
    assert rows[2]["polarity"] == pytest.approx(-0.1)
    assert rows[2]["sentiment"] == "neutral"
    assert rows[3]["polarity"] == 0.0 and rows[3]["sentiment"] == "neutral"
    assert rows[4]["polarity"] == 0.0  # punctuation stays on the token: 'good!' is no hit
    assert rows[5]["polarity"] == 0.0 and rows[5]["subjectivity"] == 0.5
    assert rows[0]["sentiment"] == "positive" and rows[1]["sentiment"] == "negative"


def test_valence_rules(spark, lex):
    rows = _score(spark, lex, ["good", "not good", "good!", "", "bad but good"], "valence")
    assert rows[0]["compound"] == pytest.approx(round(2 / math.sqrt(4 + 15), 4))
    neg = 2 * -0.74
    assert rows[1]["compound"] == pytest.approx(round(neg / math.sqrt(neg * neg + 15), 4))
    s = 2 + 0.292
    assert rows[2]["compound"] == pytest.approx(round(s / math.sqrt(s * s + 15), 4))
    assert rows[3]["compound"] == 0.0 and rows[3]["sentiment"] == "neutral"
    s = -2.5 * 0.5 + 2.0 * 1.5
    assert rows[4]["compound"] == pytest.approx(round(s / math.sqrt(s * s + 15), 4))
    assert rows[0]["sentiment"] == "positive" and rows[1]["sentiment"] == "negative"
    for r in rows.values():
        if r["review_id"] != 3:
            assert r["pos"] + r["neg"] + r["neu"] == pytest.approx(1.0, abs=2e-4)


def test_both_and_unknown_methods(spark, lex):
    both = _score(spark, lex, ["good bad"], "both")[0]
    assert both["sentiment"] == "neutral"  # the polarity label, although the valence is negative
    assert both["compound"] < 0
    other = _score(spark, lex, ["good"], "textblob-like")[0]
    assert other["method"] == "polarity" and other["polarity"] == pytest.approx(0.5)


def test_word_list_hits(spark, lex):
    df = spark.createDataFrame([(1, "good good great! bad")], "review_id long, reviewText string")
    row = S.classify_reviews(df, lex).first()
    assert (row["positive_words"], row["negative_words"]) == (1, 1)
    assert "good" in POSITIVE_WORDS and "bad" in NEGATIVE_WORDS
