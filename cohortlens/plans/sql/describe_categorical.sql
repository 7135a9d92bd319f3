-- Most frequent value per categorical panel feature and its percent of all rows.
WITH roles AS (
  SELECT 'sex' AS feature, 0 AS pos, count_if(sex IS NOT NULL AND NOT coalesce(TRY_CAST(trim(sex) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
  UNION ALL
  SELECT 'ppi_flag' AS feature, 1 AS pos, count_if(ppi_flag IS NOT NULL AND NOT coalesce(TRY_CAST(trim(ppi_flag) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
  UNION ALL
  SELECT 'tube_type' AS feature, 2 AS pos, count_if(tube_type IS NOT NULL AND NOT coalesce(TRY_CAST(trim(tube_type) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
  UNION ALL
  SELECT 'fasting' AS feature, 3 AS pos, count_if(fasting IS NOT NULL AND NOT coalesce(CAST(CAST(fasting AS INTEGER) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
),
c AS (
  SELECT 'sex' AS feature, 0 AS pos, 'categorical' AS type,
         round_even(CAST(100 AS DOUBLE) * (SELECT count_if(sex IS NULL) FROM panels) / (SELECT count(*) FROM panels), 2) AS missing_pct,
         coalesce((SELECT v FROM (SELECT CAST(sex AS VARCHAR) AS v, count(*) AS n FROM panels WHERE sex IS NOT NULL GROUP BY v) ORDER BY n DESC, v ASC LIMIT 1), '') AS top_category,
         coalesce((SELECT round_even(CAST(100 AS DOUBLE) * max(n) / (SELECT count(*) FROM panels), 2) FROM (SELECT count(*) AS n FROM panels WHERE sex IS NOT NULL GROUP BY CAST(sex AS VARCHAR))), 0) AS top_pct
  UNION ALL
  SELECT 'ppi_flag' AS feature, 1 AS pos, 'categorical' AS type,
         round_even(CAST(100 AS DOUBLE) * (SELECT count_if(ppi_flag IS NULL) FROM panels) / (SELECT count(*) FROM panels), 2) AS missing_pct,
         coalesce((SELECT v FROM (SELECT CAST(ppi_flag AS VARCHAR) AS v, count(*) AS n FROM panels WHERE ppi_flag IS NOT NULL GROUP BY v) ORDER BY n DESC, v ASC LIMIT 1), '') AS top_category,
         coalesce((SELECT round_even(CAST(100 AS DOUBLE) * max(n) / (SELECT count(*) FROM panels), 2) FROM (SELECT count(*) AS n FROM panels WHERE ppi_flag IS NOT NULL GROUP BY CAST(ppi_flag AS VARCHAR))), 0) AS top_pct
  UNION ALL
  SELECT 'tube_type' AS feature, 2 AS pos, 'categorical' AS type,
         round_even(CAST(100 AS DOUBLE) * (SELECT count_if(tube_type IS NULL) FROM panels) / (SELECT count(*) FROM panels), 2) AS missing_pct,
         coalesce((SELECT v FROM (SELECT CAST(tube_type AS VARCHAR) AS v, count(*) AS n FROM panels WHERE tube_type IS NOT NULL GROUP BY v) ORDER BY n DESC, v ASC LIMIT 1), '') AS top_category,
         coalesce((SELECT round_even(CAST(100 AS DOUBLE) * max(n) / (SELECT count(*) FROM panels), 2) FROM (SELECT count(*) AS n FROM panels WHERE tube_type IS NOT NULL GROUP BY CAST(tube_type AS VARCHAR))), 0) AS top_pct
  UNION ALL
  SELECT 'fasting' AS feature, 3 AS pos, 'categorical' AS type,
         round_even(CAST(100 AS DOUBLE) * (SELECT count_if(fasting IS NULL) FROM panels) / (SELECT count(*) FROM panels), 2) AS missing_pct,
         coalesce((SELECT v FROM (SELECT CAST(fasting AS VARCHAR) AS v, count(*) AS n FROM panels WHERE fasting IS NOT NULL GROUP BY v) ORDER BY n DESC, v ASC LIMIT 1), '') AS top_category,
         coalesce((SELECT round_even(CAST(100 AS DOUBLE) * max(n) / (SELECT count(*) FROM panels), 2) FROM (SELECT count(*) AS n FROM panels WHERE fasting IS NOT NULL GROUP BY CAST(fasting AS VARCHAR))), 0) AS top_pct
)
SELECT c.feature, c.type, c.missing_pct, c.top_category, c.top_pct
FROM c JOIN roles r USING (feature)
WHERE NOT r.is_binary
