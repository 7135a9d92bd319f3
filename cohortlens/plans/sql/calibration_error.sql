-- Expected calibration error per run and family, with and without zero scores.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
),
b AS (SELECT run_id, family, label, prob, (CASE WHEN 1 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 2 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 3 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 4 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 5 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 6 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 7 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 8 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 9 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 10 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 11 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 12 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 13 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 14 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 15 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 16 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 17 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 18 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 19 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) AS e FROM s),
per AS (
  SELECT run_id, family, e,
         count_if(prob > 0) AS nb, sum(CASE WHEN prob > 0 THEN label END) AS yb, sum(CASE WHEN prob > 0 THEN prob END) AS pb,
         count(*) AS nz, sum(label) AS yz, sum(prob) AS pz
  FROM b GROUP BY run_id, family, e
)
SELECT run_id, family, CAST(sum(nz) AS BIGINT) AS n,
       sum(CASE WHEN nb > 0 THEN abs(CAST(yb AS DOUBLE) / nb - pb / nb) * nb ELSE 0 END) / sum(nz) AS ece,
       sum(abs(CAST(yz AS DOUBLE) / nz - pz / nz) * nz) / sum(nz) AS ece_include_zero
FROM per GROUP BY run_id, family
