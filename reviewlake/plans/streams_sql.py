"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables."""

from reviewlake.plans.recommend_sql import _MODEL, _body

ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

INGEST_INTERACTIONS = f"""
SELECT DISTINCT event_id, user_id, item_id, interaction_type, rating,
       CASE WHEN regexp_matches(coalesce(timestamp, ''), '{ISO_DATETIME}')
            THEN try_cast(timestamp AS TIMESTAMPTZ) END AS event_time,
       ingested_at
FROM interaction_log
"""

STREAM_INTERACTION_COUNTS = """
SELECT interaction_type, count(DISTINCT event_id)::BIGINT AS events FROM interaction_log GROUP BY interaction_type
UNION ALL
SELECT NULL, count(DISTINCT event_id)::BIGINT FROM interaction_log
"""

STREAM_SEEN_ITEMS = """
SELECT user_id, item_id, count(DISTINCT event_id)::BIGINT AS events, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested
FROM interaction_log GROUP BY user_id, item_id
"""

REFRESH_RECOMMENDATIONS = "WITH " + _body(_MODEL) + """
, active AS (SELECT DISTINCT user_id FROM interaction_log WHERE user_id IN (SELECT user_id FROM user_factors))
, seen_all AS (
  SELECT user_id, item_id FROM seen
  UNION
  SELECT DISTINCT l.user_id, l.item_id FROM interaction_log l JOIN cat c ON c.item_id = l.item_id
), ns2 AS (SELECT user_id, count(*) AS s FROM seen_all GROUP BY user_id)
, sc AS (
  SELECT u.user_id, c.item_id,
         1 / (1 + exp(-(list_dot_product(u.factors::DOUBLE[], c.factors::DOUBLE[]) + u.bias + c.bias + mf.g))) AS score
  FROM user_factors u JOIN active a ON a.user_id = u.user_id CROSS JOIN cat c CROSS JOIN mf CROSS JOIN ncat
  LEFT JOIN ns2 ON ns2.user_id = u.user_id
  WHERE coalesce(ns2.s, 0) >= ncat.n
     OR NOT EXISTS (SELECT 1 FROM seen_all s WHERE s.user_id = u.user_id AND s.item_id = c.item_id)
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM sc)
SELECT user_id, rank::INT AS rank, item_id, score FROM r WHERE rank <= 10
"""

BROWSE_SESSIONS = """
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, action, seen_at FROM browse_log),
g AS (SELECT *, CASE WHEN seen_at - lag(seen_at) OVER u <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM e WINDOW u AS (PARTITION BY user_id ORDER BY seen_at, event_id)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY seen_at, event_id) AS session FROM g)
SELECT user_id, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS events,
       count(DISTINCT item_id) AS items, count(*) FILTER (WHERE action = 'purchase') AS purchases
FROM s GROUP BY user_id, session
"""
