"""Reference SQL (DuckDB dialect) for the text and sentiment jobs."""

from reviewlake.functions.text import KEYWORD_STOP_WORDS, NEGATIVE_WORDS, POSITIVE_WORDS
from reviewlake.plans.reviews_sql import CLEAN_REVIEWS, WS


def _in_list(words: list[str]) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def clean_sql(col: str) -> str:
    """DuckDB form of the text cleaning steps."""
    t = f"lower(coalesce({col}, ''))"
    t = f"regexp_replace({t}, '(?:http|www)[^{WS}]+', '', 'g')"
    t = f"regexp_replace({t}, '[^{WS}]+@[^{WS}]+', '', 'g')"
    t = f"regexp_replace({t}, '<[^\\n]*?>', '', 'g')"
    t = f"regexp_replace({t}, '[^a-zA-Z0-9{WS}.!?,''\\-]', '', 'g')"
    t = f"regexp_replace({t}, '[{WS}]+', ' ', 'g')"
    return f"trim({t}, ' ')"


CLEAN_TEXT = f"SELECT review_id, {clean_sql('reviewText')} AS clean_text FROM product_reviews"

# Space tokens of every review row's cleaned text, with 1-based positions.
TOKENS = f"""
WITH c AS (SELECT *, {clean_sql('reviewText')} AS ct FROM product_reviews)
, s AS (SELECT *, CASE WHEN ct = '' THEN []::VARCHAR[] ELSE string_split(ct, ' ') END AS toks FROM c)
, t AS (SELECT review_id, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos FROM s)
"""

EXTRACT_KEYWORDS = TOKENS + f"""
, k AS (SELECT review_id, tok, count(*) AS cnt, min(pos) AS first FROM t
        WHERE length(tok) > 2 AND tok NOT IN ({_in_list(KEYWORD_STOP_WORDS)}) GROUP BY review_id, tok)
, r AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY cnt DESC, first) AS rank FROM k)
SELECT review_id, rank::INT AS rank, tok AS keyword, cnt::BIGINT AS count FROM r WHERE rank <= 10
"""

ITEM_KEYWORDS = CLEAN_REVIEWS + f"""
, s AS (SELECT review_id, asin, {clean_sql('reviewText')} AS ct FROM clean WHERE asin IS NOT NULL)
, t AS (SELECT review_id, asin, unnest(CASE WHEN ct = '' THEN []::VARCHAR[] ELSE string_split(ct, ' ') END) AS tok
        FROM s)
, k AS (SELECT asin, tok, count(*) AS cnt, count(DISTINCT review_id) AS reviews FROM t
        WHERE length(tok) > 2 AND tok NOT IN ({_in_list(KEYWORD_STOP_WORDS)}) GROUP BY asin, tok)
, r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY cnt DESC, tok) AS rank FROM k)
SELECT asin, rank::INT AS rank, tok AS keyword, cnt::BIGINT AS count, reviews::BIGINT AS reviews
FROM r WHERE rank <= 10
"""

# Per review row: unrounded polarity and word-list hits.
POLARITY = TOKENS + f"""
, w AS (SELECT t.*, lag(tok) OVER (PARTITION BY review_id ORDER BY pos) AS prev FROM t)
, hits AS (
  SELECT w.review_id,
         l.polarity * coalesce(i.modifier, 1.0) * CASE WHEN n.word IS NOT NULL THEN -0.5 ELSE 1.0 END AS p
  FROM w JOIN sentiment_lexicon l ON l.word = w.tok AND l.kind = 'word'
  LEFT JOIN sentiment_lexicon i ON i.word = w.prev AND i.kind = 'intensifier'
  LEFT JOIN sentiment_lexicon n ON n.word = w.prev AND n.kind = 'negator'
)
, agg AS (SELECT review_id, avg(p) AS pol FROM hits GROUP BY review_id)
, words AS (
  SELECT review_id,
         count(DISTINCT tok) FILTER (WHERE tok IN ({_in_list(POSITIVE_WORDS)})) AS pw,
         count(DISTINCT tok) FILTER (WHERE tok IN ({_in_list(NEGATIVE_WORDS)})) AS nw
  FROM t GROUP BY review_id)
, scored AS (
  SELECT s.review_id, s.asin, s.unixReviewTime, coalesce(agg.pol, 0.0) AS pol,
         coalesce(words.pw, 0) AS pw, coalesce(words.nw, 0) AS nw
  FROM s LEFT JOIN agg USING (review_id) LEFT JOIN words USING (review_id)
)
, labelled AS (
  SELECT *, CASE WHEN pol > 0.1 THEN 'positive' WHEN pol < -0.1 THEN 'negative' ELSE 'neutral' END AS sentiment,
         abs(round(round(pol, 12)::DECIMAL(38, 12), 4)::DOUBLE) AS confidence
  FROM scored
)
"""

REVIEW_SENTIMENT_BATCH = POLARITY + """
SELECT review_id, round(round(pol, 12)::DECIMAL(38, 12), 4)::DOUBLE AS polarity, sentiment, confidence, pw::INT AS positive_words,
       nw::INT AS negative_words
FROM labelled
"""

SENTIMENT_SUMMARY = POLARITY + """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral,
       avg((sentiment = 'positive')::DOUBLE) AS positive_ratio,
       avg((sentiment = 'negative')::DOUBLE) AS negative_ratio,
       avg((sentiment = 'neutral')::DOUBLE) AS neutral_ratio,
       avg(confidence) AS avg_confidence
FROM labelled
"""

TOP_SENTIMENT_REVIEWS = POLARITY + """
, r AS (SELECT sentiment AS label, review_id, confidence,
               row_number() OVER (PARTITION BY sentiment ORDER BY confidence DESC, review_id) AS rank
        FROM labelled WHERE sentiment IN ('positive', 'negative'))
SELECT label, rank::INT AS rank, review_id, confidence FROM r WHERE rank <= 5
"""

PRODUCT_SENTIMENT = POLARITY + """
SELECT asin, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral,
       avg((sentiment = 'positive')::DOUBLE) AS positive_ratio,
       avg((sentiment = 'negative')::DOUBLE) AS negative_ratio,
       avg(confidence) AS avg_confidence
FROM labelled WHERE asin IS NOT NULL GROUP BY asin
"""

SENTIMENT_OVER_TIME = POLARITY + """
SELECT make_timestamp(unixReviewTime * 1000000) AS review_time, count(*)::BIGINT AS reviews,
       avg((sentiment = 'positive')::DOUBLE) AS positive_ratio
FROM labelled WHERE unixReviewTime IS NOT NULL GROUP BY unixReviewTime
"""

SENTIMENT_BY_DAY = POLARITY + """
SELECT make_timestamp(unixReviewTime * 1000000)::DATE AS day, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_ratio
FROM labelled WHERE unixReviewTime IS NOT NULL GROUP BY ALL
"""
