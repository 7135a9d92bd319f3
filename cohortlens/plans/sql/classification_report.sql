-- Per-class precision, recall, F1 and support with accuracy and averages.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
),
cm AS (
  SELECT run_id, family,
         CAST(count_if(label = 0 AND NOT prob > 0.5) AS BIGINT) AS tn, CAST(count_if(label = 0 AND prob > 0.5) AS BIGINT) AS fp,
         CAST(count_if(label = 1 AND NOT prob > 0.5) AS BIGINT) AS fn, CAST(count_if(label = 1 AND prob > 0.5) AS BIGINT) AS tp
  FROM s GROUP BY run_id, family
),
k AS (
  SELECT run_id, family, tn + fp + fn + tp AS n,
         coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0) AS p0, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0) AS r0,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS p1, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS r1,
         tn + fp AS s0, tp + fn AS s1, coalesce(CAST(tp + tn AS DOUBLE) / nullif(tn + fp + fn + tp, 0), 0) AS acc
  FROM cm
),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM k
)
SELECT run_id, family, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT run_id, family, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT run_id, family, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT run_id, family, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT run_id, family, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM f
