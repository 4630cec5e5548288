"""Text and sentiment jobs against their reference SQL."""

from __future__ import annotations

import pytest

from reviewlake.functions.text import is_blank
from reviewlake.plans import text, text_sql
from tests.oracle import assert_same, duck

CASES = [
    (text.clean_text, text_sql.CLEAN_TEXT),
    (text.extract_keywords, text_sql.EXTRACT_KEYWORDS),
    (text.item_keywords, text_sql.ITEM_KEYWORDS),
    (text.review_sentiment_batch, text_sql.REVIEW_SENTIMENT_BATCH),
    (text.sentiment_summary, text_sql.SENTIMENT_SUMMARY),
    (text.top_sentiment_reviews, text_sql.TOP_SENTIMENT_REVIEWS),
    (text.product_sentiment, text_sql.PRODUCT_SENTIMENT),
    (text.sentiment_over_time, text_sql.SENTIMENT_OVER_TIME),
    (text.sentiment_by_day, text_sql.SENTIMENT_BY_DAY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_blank_texts_hold_white_space_only(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [None, "", "".join(spaces), *spaces, "\u200b", "\U0001f600", " .\n", "".join(spaces) + "a"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r["i"] for r in rows.where(is_blank(rows["t"])).collect()}
    assert found == set(range(len(texts) - 4))
    assert "translate" not in str(is_blank(rows["t"]))  # which would read all of a long text
