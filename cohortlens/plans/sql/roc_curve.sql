-- ROC points per run and family with collinear points dropped and (0, 0) first.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
),
c AS (
  SELECT run_id, family, prob AS score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
  FROM s GROUP BY run_id, family, prob
),
cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w - 1 AS idx,
         sum(pos) OVER (PARTITION BY run_id, family) AS P, sum(neg) OVER (PARTITION BY run_id, family) AS N,
         count(*) OVER (PARTITION BY run_id, family) AS m
  FROM c
  WINDOW w AS (PARTITION BY run_id, family ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
nb AS (
  SELECT *, lag(tp) OVER o AS tp_prev, lag(fp) OVER o AS fp_prev, lead(tp) OVER o AS tp_next, lead(fp) OVER o AS fp_next
  FROM cum WINDOW o AS (PARTITION BY run_id, family ORDER BY idx)
),
kept AS (
  SELECT * FROM nb
  WHERE idx = 0 OR idx = m - 1 OR tp_next - 2 * tp + tp_prev <> 0 OR fp_next - 2 * fp + fp_prev <> 0
)
SELECT run_id, family, CAST(row_number() OVER (PARTITION BY run_id, family ORDER BY idx) AS INTEGER) AS point, score AS threshold,
       CASE WHEN N > 0 THEN CAST(fp AS DOUBLE) / N END AS fpr, CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / P END AS tpr
FROM kept
UNION ALL
SELECT DISTINCT run_id, family, 0, CAST(NULL AS DOUBLE), CASE WHEN N > 0 THEN CAST(0 AS DOUBLE) END, CASE WHEN P > 0 THEN CAST(0 AS DOUBLE) END FROM cum
