-- Counts, AUC, log-loss, Brier, accuracy, precision, recall and ECE per run and family.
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
auc AS (
  SELECT run_id, family,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(CAST(neg AS DOUBLE) * (tp - pos + 0.5 * pos)) / (CAST(max(P) AS DOUBLE) * max(N)) END AS auc
  FROM cum GROUP BY run_id, family
),
b AS (SELECT run_id, family, label, prob, (CASE WHEN 1 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 2 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 3 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 4 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 5 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 6 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 7 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 8 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 9 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 10 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 11 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 12 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 13 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 14 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 15 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 16 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 17 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 18 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 19 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) AS e FROM s),
per AS (
  SELECT run_id, family, e, count_if(prob > 0) AS nb, sum(CASE WHEN prob > 0 THEN label END) AS yb,
         sum(CASE WHEN prob > 0 THEN prob END) AS pb, count(*) AS nz
  FROM b GROUP BY run_id, family, e
),
ece AS (
  SELECT run_id, family, sum(CASE WHEN nb > 0 THEN abs(CAST(yb AS DOUBLE) / nb - pb / nb) * nb ELSE 0 END) / sum(nz) AS ece
  FROM per GROUP BY run_id, family
),
base AS (
  SELECT run_id, family, count(*) AS n, count_if(label = 1) AS positives, avg(-(label * ln(least(greatest(prob, 2.220446049250313e-16), 1 - 2.220446049250313e-16)) + (1 - label) * ln(1 - least(greatest(prob, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))) AS log_loss,
         avg((label - prob) * (label - prob)) AS brier,
         count_if(CASE WHEN prob > 0.5 THEN 1 ELSE 0 END = label) AS correct,
         count_if(prob > 0.5 AND label = 1) AS tp, count_if(prob > 0.5) AS pp
  FROM s GROUP BY run_id, family
)
SELECT base.run_id, base.family, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives, auc.auc, log_loss, brier,
       coalesce(CAST(correct AS DOUBLE) / nullif(n, 0), 0) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(pp, 0), 0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(positives, 0), 0) AS recall, ece.ece
FROM base JOIN auc USING (run_id, family) JOIN ece USING (run_id, family)
