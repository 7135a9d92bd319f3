-- Accuracy, precision and recall per run and family at threshold 0.5.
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
)
SELECT run_id, family,
       coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall
FROM cm
