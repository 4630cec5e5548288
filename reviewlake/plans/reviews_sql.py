"""Reference SQL (DuckDB dialect) stating what the review jobs return.

Each constant is a complete query over the tables registered as views under their
own names; tests compare the Spark jobs with them.
"""

# Unicode white space (as Python's str.isspace sees it), as an RE2 class body.
WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Deduplicated reviews (first delivery of each payload) and the clean subset.
CLEAN_REVIEWS = """
WITH dedup AS (
  SELECT min(review_id) AS review_id, reviewerID, asin, overall, reviewText, summary, helpful,
         day_diff, unixReviewTime
  FROM product_reviews
  GROUP BY reviewerID, asin, overall, reviewText, summary, helpful, day_diff, unixReviewTime
), clean AS (
  SELECT * FROM dedup
  WHERE overall BETWEEN 1 AND 5 AND reviewText IS NOT NULL AND length(reviewText) > 0
)
"""

# Clean reviews with day_diff imputed by the median over the deduplicated rows.
IMPUTED_REVIEWS = CLEAN_REVIEWS + """
, med AS (SELECT median(day_diff) AS m FROM dedup)
, imputed AS (
  SELECT c.* REPLACE (coalesce(c.day_diff, med.m) AS day_diff) FROM clean c, med
)
"""

VOTES = "try_cast(try_cast(helpful AS JSON) AS BIGINT[])"
HELPFUL_YES = f"coalesce({VOTES}[1], 0)"
TOTAL_VOTE = f"coalesce({VOTES}[2], 0)"
WORD_COUNT = f"length(regexp_extract_all(coalesce(reviewText, ''), '[^{WS}]+'))"

DATASET_STATS = CLEAN_REVIEWS + f"""
SELECT count(*)::BIGINT AS reviews,
       (count(DISTINCT reviewerID) + max((reviewerID IS NULL)::INT))::BIGINT AS users,
       (count(DISTINCT asin) + max((asin IS NULL)::INT))::BIGINT AS items,
       avg((overall >= 4)::DOUBLE) AS positive_rate,
       avg(overall) AS avg_rating,
       avg({WORD_COUNT}) AS avg_word_count
FROM clean
"""

USER_FEATURES = CLEAN_REVIEWS + f"""
SELECT reviewerID, avg(overall) AS avg_rating, coalesce(stddev_samp(overall), 0) AS rating_std,
       count(*)::BIGINT AS total_reviews, avg((overall >= 4)::DOUBLE) AS positive_ratio,
       (count(DISTINCT asin) + max((asin IS NULL)::INT))::BIGINT AS unique_items,
       sum({HELPFUL_YES})::BIGINT AS total_helpful_votes,
       avg({WORD_COUNT}) AS avg_review_length
FROM clean GROUP BY reviewerID
"""

ITEM_FEATURES = CLEAN_REVIEWS + f"""
SELECT asin, avg(overall) AS avg_rating, coalesce(stddev_samp(overall), 0) AS rating_std,
       count(*)::BIGINT AS review_count,
       (count(DISTINCT reviewerID) + max((reviewerID IS NULL)::INT))::BIGINT AS unique_users,
       avg((overall >= 4)::DOUBLE) AS positive_ratio,
       sum({HELPFUL_YES})::BIGINT AS total_helpful,
       avg(CASE WHEN {TOTAL_VOTE} > 0 THEN {HELPFUL_YES} / {TOTAL_VOTE} ELSE 0 END) AS avg_helpfulness
FROM clean GROUP BY asin
"""

ITEM_CATALOG = CLEAN_REVIEWS + """
, r AS (SELECT asin, avg(overall) AS a, count(*) AS n, avg((overall >= 4)::DOUBLE) AS p
        FROM clean WHERE asin IS NOT NULL GROUP BY asin)
SELECT i.item_id, i.asin, coalesce(r.a, 0) AS avg_rating, coalesce(r.n, 0)::BIGINT AS num_reviews,
       coalesce(r.p, 0) AS positive_ratio
FROM item_factors i LEFT JOIN r ON r.asin = i.asin
"""

USER_PROFILES = CLEAN_REVIEWS + """
, u AS (SELECT DISTINCT q.user_id, f.reviewerID FROM rec_requests q
        LEFT JOIN user_factors f ON f.user_id = q.user_id)
, h AS (SELECT reviewerID, count(*) AS n, avg(overall) AS a, count(*) FILTER (WHERE overall >= 4) AS p,
               list(asin ORDER BY review_id) AS items
        FROM clean GROUP BY reviewerID)
SELECT u.user_id, coalesce(h.n, 0)::BIGINT AS total_reviews, coalesce(h.a, 0) AS avg_rating,
       coalesce(h.p, 0)::BIGINT AS positive_reviews, coalesce(h.items, []::VARCHAR[]) AS reviewed_items,
       100.0 * coalesce(h.p, 0) / greatest(coalesce(h.n, 0), 1) AS engagement
FROM u LEFT JOIN h ON h.reviewerID = u.reviewerID
"""

ID_UNIVERSE = CLEAN_REVIEWS + """
SELECT (SELECT count(DISTINCT reviewerID) FROM clean)::BIGINT AS review_users,
       (SELECT count(DISTINCT asin) FROM clean)::BIGINT AS review_items,
       (SELECT count(*) FROM user_factors)::BIGINT AS model_users,
       (SELECT count(*) FROM item_factors)::BIGINT AS model_items,
       (SELECT count(DISTINCT reviewerID) FROM clean
         WHERE reviewerID NOT IN (SELECT reviewerID FROM user_factors))::BIGINT AS unmapped_users,
       (SELECT count(DISTINCT asin) FROM clean
         WHERE asin NOT IN (SELECT asin FROM item_factors))::BIGINT AS unmapped_items,
       (SELECT max(user_id) FROM user_factors)::BIGINT AS max_user_id,
       (SELECT max(item_id) FROM item_factors)::BIGINT AS max_item_id
"""

RATING_DISTRIBUTION = CLEAN_REVIEWS + """
, t AS (SELECT count(*) AS n FROM clean)
SELECT 'rating' AS kind, overall::VARCHAR AS value, count(*)::BIGINT AS reviews,
       count(*) / any_value(t.n) AS share
FROM clean, t GROUP BY overall
UNION ALL
SELECT 'label', l.value, count(c.review_id)::BIGINT, count(c.review_id) / any_value(t.n)
FROM (VALUES ('positive'), ('negative')) l(value)
LEFT JOIN clean c ON (c.overall >= 4) = (l.value = 'positive'), t
GROUP BY l.value
"""

FEATURE_HISTOGRAMS = IMPUTED_REVIEWS + f"""
, f AS (
  SELECT {WORD_COUNT}::DOUBLE AS wc,
         CASE WHEN {TOTAL_VOTE} > 0 THEN {HELPFUL_YES} / {TOTAL_VOTE} ELSE 0 END AS hr,
         day_diff, overall
  FROM imputed
), v AS (
  SELECT 'review_word_count' AS feature, wc AS v FROM f
  UNION ALL SELECT 'helpfulness_ratio', hr FROM f
  UNION ALL SELECT 'engagement_score', 0.5 * (overall - 1) / 4 + 0.3 * hr + 0.2 * (1.0 / (1 + day_diff / 30)) FROM f
), r AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM v GROUP BY feature)
, b AS (
  SELECT v.feature,
         CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor(50.0 * (v.v - r.lo) / (r.hi - r.lo)) + 1, 50) END AS bin
  FROM v JOIN r USING (feature)
), c AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT r.feature, s.bin::INT AS bin, r.lo + (s.bin - 1) * (r.hi - r.lo) / 50.0 AS lower,
       coalesce(c.n, 0)::BIGINT AS reviews
FROM r CROSS JOIN range(1, 51) s(bin)
LEFT JOIN c ON c.feature = r.feature AND c.bin = s.bin
"""

SURROGATE_IDS = CLEAN_REVIEWS + f"""
SELECT review_id, (row_number() OVER (ORDER BY review_id) - 1)::BIGINT AS user_surrogate,
       (floor(overall)::BIGINT * 1000 + (({HELPFUL_YES} % 100) + 100) % 100)::BIGINT AS item_surrogate
FROM clean
"""

BEST_RATED_UNSEEN = CLEAN_REVIEWS + """
, p AS (SELECT asin, avg(overall) AS avg_rating, count(*) AS num_reviews
        FROM clean WHERE asin IS NOT NULL GROUP BY asin)
, u AS (SELECT DISTINCT reviewerID FROM clean WHERE reviewerID IS NOT NULL)
, seen AS (SELECT DISTINCT reviewerID, asin FROM clean WHERE reviewerID IS NOT NULL AND asin IS NOT NULL)
, left_over AS (SELECT u.reviewerID, p.* FROM u CROSS JOIN p
                WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.reviewerID = u.reviewerID AND s.asin = p.asin))
, users_left AS (SELECT DISTINCT reviewerID FROM left_over)
, cand AS (SELECT * FROM left_over
           UNION ALL
           SELECT u.reviewerID, p.* FROM u CROSS JOIN p
           WHERE u.reviewerID NOT IN (SELECT reviewerID FROM users_left))
, ranked AS (SELECT *, row_number() OVER (PARTITION BY reviewerID
                                          ORDER BY avg_rating DESC, num_reviews DESC, asin) AS rank
             FROM cand)
SELECT reviewerID, rank::INT AS rank, asin, round(avg_rating, 4) AS avg_rating,
       num_reviews::BIGINT AS num_reviews, floor(avg_rating)::INT AS stars
FROM ranked WHERE rank <= 10
"""

PROCESSED_REVIEWS = IMPUTED_REVIEWS + f"""
, v AS (SELECT *, {HELPFUL_YES}::BIGINT AS helpful_yes, {TOTAL_VOTE}::BIGINT AS total_vote FROM imputed)
, ud AS (SELECT reviewerID, row_number() OVER (ORDER BY min(review_id)) - 1 AS user_id
         FROM v GROUP BY reviewerID)
, idd AS (SELECT asin, row_number() OVER (ORDER BY min(review_id)) - 1 AS item_id
          FROM v GROUP BY asin)
, f AS (
  SELECT v.review_id, ud.user_id::BIGINT AS user_id, idd.item_id::BIGINT AS item_id, helpful_yes,
         total_vote, day_diff, length(reviewText)::INT AS review_length,
         length(coalesce(summary, ''))::INT AS summary_length, {WORD_COUNT}::INT AS review_word_count,
         (overall >= 4)::INT AS is_positive, (overall - 1) / 4 AS rating_normalized,
         CASE WHEN total_vote > 0 THEN helpful_yes / total_vote ELSE 0 END AS helpfulness_ratio,
         1.0 / (1 + day_diff / 30) AS recency_score, (day_diff <= 30)::INT AS is_recent,
         ('0x' || substr(md5('42:' || v.review_id::VARCHAR), 1, 15))::BIGINT AS h
  FROM v JOIN ud ON ud.reviewerID IS NOT DISTINCT FROM v.reviewerID
         JOIN idd ON idd.asin IS NOT DISTINCT FROM v.asin
), n AS (SELECT is_positive, count(*) AS n, ceil(count(*) * 0.2) AS t FROM f GROUP BY is_positive)
, pos AS (SELECT f.*, row_number() OVER (PARTITION BY f.is_positive ORDER BY h, review_id) AS p,
                 n.t AS test_n, ceil((n.n - n.t) / 8.0) AS val_n
          FROM f JOIN n USING (is_positive))
SELECT review_id, user_id, item_id, helpful_yes, total_vote, day_diff, review_length, summary_length,
       review_word_count, is_positive, rating_normalized, helpfulness_ratio, recency_score, is_recent,
       0.5 * rating_normalized + 0.3 * helpfulness_ratio + 0.2 * recency_score AS engagement_score,
       CASE WHEN p <= test_n THEN 'test' WHEN p <= test_n + val_n THEN 'val' ELSE 'train' END AS split
FROM pos
"""
