"""Reference SQL (DuckDB dialect) for the text-model jobs.

Similarities are computed here as sparse dot products (a join on term), an
independent formulation of the dense tile products the jobs use.
"""

from reviewlake.functions.text import ENGLISH_STOP_WORDS
from reviewlake.plans.reviews_sql import WS
from reviewlake.plans.text_sql import _in_list

ITEM_DOCUMENTS = f"""
WITH raw AS (SELECT * FROM product_reviews WHERE asin IS NOT NULL)
, d AS (
  SELECT asin,
         list(reviewText ORDER BY review_id) FILTER (WHERE reviewText IS NOT NULL) AS t,
         list(summary ORDER BY review_id) FILTER (WHERE summary IS NOT NULL) AS s
  FROM raw GROUP BY asin
), j AS (
  SELECT asin, array_to_string(list_concat(coalesce(t, []), coalesce(s, [])), ' ') AS document,
         (len(coalesce(t, [])) + len(coalesce(s, [])))::BIGINT AS texts
  FROM d
)
SELECT asin, document, texts FROM j WHERE regexp_matches(document, '[^{WS}]')
"""

_WORDS = """
  SELECT asin, unnest(regexp_extract_all(lower(coalesce(reviewText, '')), '[\\p{L}\\p{N}_]{2,}')) AS term FROM raw
  UNION ALL
  SELECT asin, unnest(regexp_extract_all(lower(coalesce(summary, '')), '[\\p{L}\\p{N}_]{2,}')) FROM raw
"""

# Words of the joined document without stop words, and each two that follow each other.
_PHRASES = f"""
  SELECT asin, unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
  FROM (SELECT asin, list_filter(regexp_extract_all(lower(document), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                                 lambda x: x NOT IN ({_in_list(ENGLISH_STOP_WORDS)})) AS t FROM ({ITEM_DOCUMENTS}))
"""


def _vectors(tokens: str, terms: str) -> str:
    """Unit-length TF-IDF weights u(asin, term) and the kept documents."""
    return f"""
WITH raw AS (SELECT review_id, asin, reviewText, summary FROM product_reviews WHERE asin IS NOT NULL)
, keep AS (
  SELECT asin FROM raw GROUP BY asin
  HAVING bool_or(regexp_matches(coalesce(reviewText, ''), '[^{WS}]') OR regexp_matches(coalesce(summary, ''), '[^{WS}]'))
), n AS (SELECT count(*) AS n FROM keep)
, tok AS ({tokens}
), tf AS (
  SELECT asin, term, count(*) AS c FROM tok WHERE term NOT IN ({_in_list(ENGLISH_STOP_WORDS)}) GROUP BY asin, term
), tot AS (SELECT term, sum(c) AS total, count(*) AS df FROM tf GROUP BY term)
, vocab AS (
  SELECT term, df FROM (SELECT *, row_number() OVER (ORDER BY total DESC, term) AS r FROM tot), n
  WHERE r <= {terms} AND n.n >= 2
), w AS (
  SELECT tf.asin, tf.term, tf.c * (ln((1 + n.n) / (1 + v.df)) + 1) AS w FROM tf JOIN vocab v USING (term), n
), u AS (SELECT asin, term, w / sqrt(sum(w * w) OVER (PARTITION BY asin)) AS weight FROM w)
, docs AS (SELECT keep.asin FROM keep, n WHERE n.n >= 2)
, dot AS (
  SELECT a.asin AS a, b.asin AS b, sum(a.weight * b.weight) AS s FROM u a JOIN u b USING (term)
  WHERE a.asin <> b.asin GROUP BY a.asin, b.asin
), pairs AS (
  SELECT x.asin AS a, y.asin AS b, round(coalesce(dot.s, 0), 6) AS similarity
  FROM docs x JOIN docs y ON x.asin <> y.asin LEFT JOIN dot ON dot.a = x.asin AND dot.b = y.asin
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM pairs
)
"""


_VECTORS = _vectors(_WORDS, "least(100, 5 * n.n)")

TFIDF_VECTORS = _VECTORS + "SELECT asin, term, weight FROM u"

SIMILAR_ITEMS = _VECTORS + """
SELECT a AS asin, rank::INT AS rank, b AS neighbor_asin, similarity FROM ranked WHERE rank <= 10
"""

_TWENTY_NEAREST = """
SELECT a AS asin, rank::INT AS rank, b AS neighbor_asin, similarity FROM ranked WHERE rank <= 20
"""

TEXT_SIMILARITY_MODEL = _VECTORS + _TWENTY_NEAREST

PHRASE_TEXT_MODEL = _vectors(_PHRASES, "1000") + _TWENTY_NEAREST

ITEM_SIMILARITY = _VECTORS + """
SELECT a AS asin_a, b AS asin_b, similarity FROM pairs WHERE a < b AND similarity > 0
"""
