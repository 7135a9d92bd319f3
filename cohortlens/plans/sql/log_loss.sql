-- Mean binary cross-entropy per run and family.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
)
SELECT run_id, family, CAST(count(*) AS BIGINT) AS n, avg(-(label * ln(least(greatest(prob, 2.220446049250313e-16), 1 - 2.220446049250313e-16)) + (1 - label) * ln(1 - least(greatest(prob, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))) AS log_loss FROM s GROUP BY run_id, family
