"""Reference SQL (DuckDB dialect) for the recommendation jobs.

Model lists are brute force here: every (user, item) pair is scored and ranked,
an independent check of the blocked tile products the jobs use.
"""

from reviewlake.plans.reviews_sql import CLEAN_REVIEWS
from reviewlake.plans.similarity_sql import _VECTORS


def _body(sql: str) -> str:
    """A WITH query's CTE list, to extend with more CTEs."""
    text = sql.strip()
    assert text.startswith("WITH ")
    return text[len("WITH "):]


_MODEL = "WITH " + _body(CLEAN_REVIEWS) + """
, mf AS (SELECT global_bias AS g FROM model_meta WHERE model_name = 'mf')
, cat AS (SELECT * FROM item_factors WHERE asin IN (SELECT asin FROM clean WHERE asin IS NOT NULL))
, ncat AS (SELECT count(*) AS n FROM cat)
, seen AS (SELECT DISTINCT u.user_id, c.item_id FROM clean r JOIN user_factors u ON u.reviewerID = r.reviewerID
           JOIN cat c ON c.asin = r.asin)
, nseen AS (SELECT user_id, count(*) AS s FROM seen GROUP BY user_id)
, ml_all AS (
  SELECT u.user_id, c.item_id,
         1 / (1 + exp(-(list_dot_product(u.factors::DOUBLE[], c.factors::DOUBLE[]) + u.bias + c.bias + mf.g))) AS score
  FROM user_factors u CROSS JOIN cat c CROSS JOIN mf CROSS JOIN ncat LEFT JOIN nseen ns ON ns.user_id = u.user_id
  WHERE coalesce(ns.s, 0) >= ncat.n
     OR NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = c.item_id)
)
, ml_ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM ml_all)
"""

RECOMMEND_ML = _MODEL + "SELECT user_id, rank::INT AS rank, item_id, score FROM ml_ranked WHERE rank <= 10"

BATCH_RECOMMENDATIONS = """
WITH mf AS (SELECT global_bias AS g FROM model_meta WHERE model_name = 'mf')
, s AS (
  SELECT u.user_id, i.item_id,
         1 / (1 + exp(-(list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]) + u.bias + i.bias + mf.g))) AS score
  FROM user_factors u CROSS JOIN item_factors i CROSS JOIN mf
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s)
SELECT user_id, rank::INT AS rank, item_id, score FROM r WHERE rank <= 10
"""

UNSEEN_CANDIDATES = _MODEL + """
SELECT u.user_id, c.item_id, coalesce(ns.s, 0) >= ncat.n AS exhausted
FROM user_factors u CROSS JOIN cat c CROSS JOIN ncat LEFT JOIN nseen ns ON ns.user_id = u.user_id
WHERE coalesce(ns.s, 0) >= ncat.n
   OR NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = c.item_id)
"""

_CONTENT = "WITH " + _body(_VECTORS) + ", " + _body(_MODEL) + """
, liked AS (SELECT u.user_id, r.asin, row_number() OVER (PARTITION BY r.reviewerID ORDER BY r.review_id) AS sr
            FROM clean r JOIN user_factors u ON u.reviewerID = r.reviewerID WHERE r.overall >= 4)
, seeds AS (SELECT * FROM liked WHERE sr <= 5)
, nb AS (SELECT a, b, similarity FROM ranked WHERE rank <= 20)
, cs AS (SELECT s.user_id, i.item_id, sum(nb.similarity) AS score
         FROM seeds s JOIN nb ON nb.a = s.asin JOIN item_factors i ON i.asin = nb.b GROUP BY s.user_id, i.item_id)
, ct_ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM cs)
, hy AS (
  SELECT coalesce(m.user_id, c.user_id) AS user_id, coalesce(m.item_id, c.item_id) AS item_id,
         0.7 * coalesce(m.score, 0) + 0.3 * coalesce(c.score, 0) AS score
  FROM (SELECT * FROM ml_ranked WHERE rank <= 20) m
  FULL OUTER JOIN (SELECT * FROM ct_ranked WHERE rank <= 20) c ON m.user_id = c.user_id AND m.item_id = c.item_id
)
, hy_ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM hy)
"""

RECOMMEND_CONTENT = _CONTENT + "SELECT user_id, rank::INT AS rank, item_id, score FROM ct_ranked WHERE rank <= 10"

HYBRID_RECOMMENDATIONS = _CONTENT + """
, pr AS (SELECT asin, avg(overall) AS a, count(*) AS n FROM clean WHERE asin IS NOT NULL GROUP BY asin)
SELECT h.user_id, h.rank::INT AS rank, h.item_id, round(h.score, 4) AS score, coalesce(pr.a, 0) AS avg_rating,
       coalesce(pr.n, 0)::BIGINT AS num_reviews, floor(coalesce(pr.a, 0))::INT AS stars
FROM hy_ranked h LEFT JOIN item_factors i ON i.item_id = h.item_id LEFT JOIN pr ON pr.asin = i.asin
WHERE h.rank <= 10
"""

COMPARE_METHODS = _CONTENT + """
SELECT u.user_id, s.rank::INT AS rank, m.item_id AS ml_item, c.item_id AS content_item, h.item_id AS hybrid_item
FROM user_factors u CROSS JOIN range(1, 6) s(rank)
LEFT JOIN ml_ranked m ON m.user_id = u.user_id AND m.rank = s.rank
LEFT JOIN ct_ranked c ON c.user_id = u.user_id AND c.rank = s.rank
LEFT JOIN hy_ranked h ON h.user_id = u.user_id AND h.rank = s.rank
"""

MF_SCORE = "WITH " + _body(CLEAN_REVIEWS) + """
, mf AS (SELECT global_bias AS g FROM model_meta WHERE model_name = 'mf')
, s AS (
  SELECT r.review_id, u.user_id, i.item_id, r.overall,
         1 / (1 + exp(-(list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]) + u.bias + i.bias + mf.g))) AS score
  FROM clean r JOIN user_factors u ON u.reviewerID = r.reviewerID JOIN item_factors i ON i.asin = r.asin CROSS JOIN mf
)
"""

MF_SCORES = MF_SCORE + "SELECT review_id, user_id, item_id, score, (score > 0.5)::INT AS predicted FROM s"

EVALUATE_RECOMMENDER = MF_SCORE + """
, p AS (SELECT review_id, (overall >= 4)::INT AS label, score FROM s)
, c AS (
  SELECT count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
         count(*) AS n, count(*) FILTER (WHERE label = 1) AS npos, count(*) FILTER (WHERE label = 0) AS nneg
  FROM p
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
), sc AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
          FROM p GROUP BY score)
, cv AS (SELECT *, sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
                 sum(neg) OVER () AS nn FROM sc)
, auc AS (SELECT sum(pos * (nn - fp + 0.5 * neg)) AS w FROM cv), r AS (SELECT *, row_number() OVER w AS rank, sum(label) OVER w AS cum FROM p
         WINDOW w AS (ORDER BY score DESC, review_id ROWS UNBOUNDED PRECEDING))
, rk AS (
  SELECT count(*) FILTER (WHERE rank <= 5 AND label = 1) AS h5, count(*) FILTER (WHERE rank <= 10 AND label = 1) AS h10,
         count(*) FILTER (WHERE rank <= 20 AND label = 1) AS h20, sum(CASE WHEN label = 1 THEN cum / rank END) AS ap
  FROM r
)
SELECT m.n::BIGINT AS n, CASE WHEN m.n > 0 THEN (m.tp + m.tn) / m.n ELSE 0 END AS accuracy, m.precision, m.recall,
       CASE WHEN m.precision + m.recall > 0 THEN 2 * m.precision * m.recall / (m.precision + m.recall) ELSE 0 END AS f1,
       CASE WHEN m.npos > 0 AND m.nneg > 0 THEN auc.w / (m.npos * m.nneg) END AS auc,
       rk.h5 / 5.0 AS precision_at_5, CASE WHEN m.npos > 0 THEN rk.h5 / m.npos ELSE 0 END AS recall_at_5,
       rk.h10 / 10.0 AS precision_at_10, CASE WHEN m.npos > 0 THEN rk.h10 / m.npos ELSE 0 END AS recall_at_10,
       rk.h20 / 20.0 AS precision_at_20, CASE WHEN m.npos > 0 THEN rk.h20 / m.npos ELSE 0 END AS recall_at_20,
       CASE WHEN m.npos > 0 THEN rk.ap / m.npos ELSE 0 END AS map
FROM m, auc, rk
"""

MERGED_RATINGS = "WITH " + _body(CLEAN_REVIEWS) + """
, rated AS (
  SELECT u.user_id, r.reviewerID, i.item_id, r.asin, r.overall AS rating, 'review' AS source, NULL::TIMESTAMPTZ AS rated_at, r.review_id AS rating_id
  FROM clean r LEFT JOIN user_factors u ON u.reviewerID = r.reviewerID LEFT JOIN item_factors i ON i.asin = r.asin
  WHERE r.reviewerID IS NOT NULL AND r.asin IS NOT NULL
  UNION ALL
  SELECT e.user_id, u.reviewerID, e.item_id, i.asin, e.rating, 'interaction', e.ingested_at, e.event_id
  FROM (SELECT DISTINCT event_id, user_id, item_id, rating, ingested_at FROM interaction_log
        WHERE interaction_type = 'rate' AND rating BETWEEN 1 AND 5) e
  LEFT JOIN user_factors u ON u.user_id = e.user_id LEFT JOIN item_factors i ON i.item_id = e.item_id
), ranked AS (
  SELECT *, count(*) OVER pair AS ratings,
         row_number() OVER (PARTITION BY user_id, reviewerID, item_id, asin ORDER BY rated_at DESC NULLS LAST, rating_id DESC) AS n
  FROM rated WINDOW pair AS (PARTITION BY user_id, reviewerID, item_id, asin)
)
SELECT user_id, reviewerID, item_id, asin, rating, source, ratings, (rating >= 4)::INT AS is_positive FROM ranked WHERE n = 1
"""
