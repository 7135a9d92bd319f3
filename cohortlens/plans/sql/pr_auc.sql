-- Step-wise area under the precision-recall curve per run and family.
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
)
SELECT run_id, family, CASE WHEN max(P) > 0 THEN sum(pos * (CAST(tp AS DOUBLE) / (tp + fp))) / max(P) END AS pr_auc
FROM cum GROUP BY run_id, family
