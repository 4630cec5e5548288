"""Reference SQL (DuckDB dialect) for the evaluation jobs."""

# Per model: confusion counts at the strict 0.5 threshold.
_COUNTS = """
c AS (
  SELECT model_name,
         count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn,
         count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
         count(*) AS n
  FROM model_predictions GROUP BY model_name
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
            CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy
  FROM c
), mf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM m
)
"""

# Per model and distinct score: positives, negatives and counts at or above it.
_CURVE = """
s AS (
  SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM model_predictions GROUP BY model_name, score
), cv AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N
  FROM s WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
), auc AS (
  SELECT model_name, CASE WHEN any_value(P) > 0 AND any_value(N) > 0
                          THEN sum(pos * (N - fp + 0.5 * neg)) / (any_value(P) * any_value(N)) END AS auc
  FROM cv GROUP BY model_name
)
"""

# Per model ranking by score descending, ties by review_id.
_RANKED = """
r AS (
  SELECT *, row_number() OVER w AS rank, sum((label = 1)::INT) OVER w AS cum_pos
  FROM model_predictions
  WINDOW w AS (PARTITION BY model_name ORDER BY score DESC, review_id ROWS UNBOUNDED PRECEDING)
), rk AS (
  SELECT model_name,
         count(*) FILTER (WHERE rank <= 5 AND label = 1) / 5.0 AS precision_at_5,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0
              THEN count(*) FILTER (WHERE rank <= 5 AND label = 1) / count(*) FILTER (WHERE label = 1)
              ELSE 0 END AS recall_at_5,
         count(*) FILTER (WHERE rank <= 10 AND label = 1) / 10.0 AS precision_at_10,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0
              THEN count(*) FILTER (WHERE rank <= 10 AND label = 1) / count(*) FILTER (WHERE label = 1)
              ELSE 0 END AS recall_at_10,
         count(*) FILTER (WHERE rank <= 20 AND label = 1) / 20.0 AS precision_at_20,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0
              THEN count(*) FILTER (WHERE rank <= 20 AND label = 1) / count(*) FILTER (WHERE label = 1)
              ELSE 0 END AS recall_at_20,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0
              THEN sum(CASE WHEN label = 1 THEN cum_pos / rank END) / count(*) FILTER (WHERE label = 1)
              ELSE 0 END AS map
  FROM r GROUP BY model_name
)
"""

CONFUSION_MATRIX = """
WITH cells AS (SELECT DISTINCT model_name, l.label, p.predicted FROM model_predictions,
               (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(predicted))
, n AS (SELECT model_name, label, (score > 0.5)::INT AS predicted, count(*) AS n
        FROM model_predictions GROUP BY ALL)
SELECT cells.model_name, cells.label::INT AS label, cells.predicted::INT AS predicted,
       coalesce(n.n, 0)::BIGINT AS rows,
       100.0 * coalesce(n.n, 0) / sum(coalesce(n.n, 0)) OVER (PARTITION BY cells.model_name) AS percent
FROM cells LEFT JOIN n USING (model_name, label, predicted)
"""

ROC_CURVE = "WITH " + _CURVE + """
SELECT model_name, score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 THEN tp / P END AS tpr
FROM cv
"""

PRECISION_RECALL_CURVE = "WITH " + _CURVE + """
, pts AS (SELECT model_name, score AS threshold, tp / (tp + fp) AS precision,
                 CASE WHEN P > 0 THEN tp / P END AS recall, pos, P FROM cv)
SELECT model_name, threshold, precision, recall,
       CASE WHEN P > 0 THEN sum(pos / P * precision) OVER (PARTITION BY model_name) END AS average_precision
FROM pts
"""

SCORE_DISTRIBUTION = """
WITH q AS (
  SELECT model_name, label, count(*) AS rows, avg(score) AS mean,
         quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
  FROM model_predictions GROUP BY model_name, label
), w AS (
  SELECT q.model_name, q.label,
         min(p.score) FILTER (WHERE p.score >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(p.score) FILTER (WHERE p.score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN model_predictions p USING (model_name, label) GROUP BY q.model_name, q.label
), o AS (
  SELECT w.model_name, w.label,
         count(*) FILTER (WHERE p.score < w.whisker_low OR p.score > w.whisker_high) AS outliers
  FROM w JOIN model_predictions p USING (model_name, label) GROUP BY w.model_name, w.label
)
SELECT q.model_name, q.label, q.rows::BIGINT AS rows, q.mean, q.q1, q.median, q.q3, w.whisker_low,
       w.whisker_high, o.outliers::BIGINT AS outliers
FROM q JOIN w USING (model_name, label) JOIN o USING (model_name, label)
"""

CLASSIFICATION_REPORT = "WITH " + _COUNTS + """
, k AS (
  SELECT model_name, n,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         precision AS p1, recall AS r1, tn + fp AS s0, tp + fn AS s1, accuracy
  FROM m
), f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM k
)
SELECT model_name, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n::BIGINT FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, n::BIGINT FROM f
"""

COMPARE_MODELS = "WITH " + _COUNTS + ", " + _CURVE + ", " + _RANKED + """
SELECT mf.model_name, mf.accuracy, mf.precision, mf.recall, mf.f1, auc.auc, rk.precision_at_5, rk.recall_at_5,
       rk.precision_at_10, rk.recall_at_10, rk.precision_at_20, rk.recall_at_20, rk.map
FROM mf JOIN auc USING (model_name) JOIN rk USING (model_name)
"""

VALIDATION_METRICS = "WITH " + _COUNTS + ", " + _CURVE + """
, ll AS (
  SELECT model_name,
         avg(-(label * greatest(coalesce(CASE WHEN score > 0 THEN ln(score) END, -100), -100)
               + (1 - label) * greatest(coalesce(CASE WHEN score < 1 THEN ln(1 - score) END, -100), -100)))
           AS log_loss
  FROM model_predictions GROUP BY model_name
)
SELECT mf.model_name, mf.n::BIGINT AS rows, ll.log_loss, auc.auc, mf.precision, mf.recall, mf.f1
FROM mf JOIN ll USING (model_name) JOIN auc USING (model_name)
"""

_USER_RANKS = """
WITH u AS (
  SELECT p.*, r.reviewerID FROM model_predictions p JOIN product_reviews r USING (review_id)
  WHERE r.reviewerID IS NOT NULL
), rr AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, reviewerID ORDER BY score DESC, review_id) AS rk FROM u
), per_user AS (
  SELECT model_name, reviewerID,
         count(*) FILTER (WHERE rk <= 10 AND label = 1) AS hits,
         count(*) FILTER (WHERE label = 1) AS positives,
         coalesce(sum(CASE WHEN rk <= 10 AND label = 1 THEN 1.0 / log2(rk + 1) END), 0) AS dcg
  FROM rr GROUP BY model_name, reviewerID
)
"""

NDCG_AT_K = _USER_RANKS + """
, ideal AS (
  SELECT p.model_name, p.reviewerID, p.dcg,
         (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(p.positives, 10) + 1) t(i)) AS idcg
  FROM per_user p WHERE p.positives > 0
)
SELECT model_name, count(*)::BIGINT AS users, avg(dcg / idcg) AS ndcg_at_10 FROM ideal GROUP BY model_name
"""

PER_USER_PRECISION_AT_K = _USER_RANKS + """
SELECT model_name, count(*)::BIGINT AS users, avg(hits / 10.0) AS precision_at_10,
       avg(CASE WHEN positives > 0 THEN hits / positives END) AS recall_at_10
FROM per_user GROUP BY model_name
"""

TRAINING_HISTORY = """
WITH l AS (SELECT DISTINCT * FROM epoch_log)
, a AS (
  SELECT *, max(val_auc) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS prev_best,
         lag(learning_rate) OVER (PARTITION BY run_id ORDER BY epoch) AS prev_lr
  FROM l
), b AS (
  SELECT *, (val_auc IS NOT NULL AND (prev_best IS NULL OR val_auc > prev_best))::INT AS improved FROM a
), c AS (
  SELECT *, sum(improved) OVER w AS recent, count(*) OVER w AS recent_rows
  FROM b WINDOW w AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), best AS (
  SELECT run_id, epoch AS best_epoch, val_auc AS best_val_auc, val_loss AS best_val_loss
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_auc DESC, epoch) AS r
        FROM l WHERE val_auc IS NOT NULL) WHERE r = 1
)
SELECT c.run_id, any_value(c.model_name) AS model_name, count(DISTINCT c.epoch)::INT AS epochs,
       any_value(best.best_epoch)::INT AS best_epoch, any_value(best.best_val_auc) AS best_val_auc,
       any_value(best.best_val_loss) AS best_val_loss,
       min(c.epoch) FILTER (WHERE c.recent_rows = 5 AND c.recent = 0)::INT AS early_stop_epoch,
       count(*) FILTER (WHERE c.learning_rate < c.prev_lr)::INT AS lr_cuts,
       arg_max(c.train_loss, c.epoch) AS final_train_loss
FROM c LEFT JOIN best USING (run_id) GROUP BY c.run_id
"""
