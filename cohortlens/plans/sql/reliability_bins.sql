-- Reliability points per run, family and right-closed bin of width 0.05.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
),
b AS (
  SELECT run_id, family, label, prob, CAST((CASE WHEN 1 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 2 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 3 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 4 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 5 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 6 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 7 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 8 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 9 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 10 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 11 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 12 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 13 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 14 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 15 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 16 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 17 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 18 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 19 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) AS INTEGER) AS bin FROM s
),
rb AS (
  SELECT run_id, family, bin, avg(prob) AS mean_prob, avg(CAST(label AS DOUBLE)) AS frac_pos, CAST(count(*) AS BIGINT) AS n
  FROM b GROUP BY run_id, family, bin
)
SELECT * FROM rb
