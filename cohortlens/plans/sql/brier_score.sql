-- Mean squared error of the probabilities per run and family.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
)
SELECT run_id, family, CAST(count(*) AS BIGINT) AS n, avg((label - prob) * (label - prob)) AS brier FROM s GROUP BY run_id, family
