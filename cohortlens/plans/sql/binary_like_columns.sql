-- Whether each non-numeric panel column holds only 0/1 flags.
SELECT 'site_code' AS column_name, count_if(site_code IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(site_code AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(site_code IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(site_code AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN TRY_CAST(trim(CAST(site_code AS VARCHAR)) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(CAST(site_code AS VARCHAR)) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
UNION ALL
SELECT 'collected_at' AS column_name, count_if(collected_at IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(collected_at AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(collected_at IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(collected_at AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN TRY_CAST(trim(CAST(collected_at AS VARCHAR)) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(CAST(collected_at AS VARCHAR)) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
UNION ALL
SELECT 'ingested_at' AS column_name, count_if(ingested_at IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(ingested_at AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(ingested_at IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(ingested_at AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN TRY_CAST(trim(CAST(ingested_at AS VARCHAR)) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(CAST(ingested_at AS VARCHAR)) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
UNION ALL
SELECT 'sex' AS column_name, count_if(sex IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(sex AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(sex IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(sex AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN TRY_CAST(trim(CAST(sex AS VARCHAR)) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(CAST(sex AS VARCHAR)) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
UNION ALL
SELECT 'ppi_flag' AS column_name, count_if(ppi_flag IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(ppi_flag AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(ppi_flag IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(ppi_flag AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN TRY_CAST(trim(CAST(ppi_flag AS VARCHAR)) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(CAST(ppi_flag AS VARCHAR)) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
UNION ALL
SELECT 'tube_type' AS column_name, count_if(tube_type IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(tube_type AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(tube_type IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(tube_type AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN TRY_CAST(trim(CAST(tube_type AS VARCHAR)) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(CAST(tube_type AS VARCHAR)) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
UNION ALL
SELECT 'fasting' AS column_name, count_if(fasting IS NOT NULL AND NOT coalesce(CAST(CAST(fasting AS INTEGER) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(fasting IS NOT NULL AND NOT coalesce(CAST(CAST(fasting AS INTEGER) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN CAST(CAST(fasting AS INTEGER) AS DOUBLE) IN (0, 1) THEN CAST(CAST(fasting AS INTEGER) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
UNION ALL
SELECT 'comment' AS column_name, count_if(comment IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(comment AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary, CASE WHEN count_if(comment IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(comment AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN CAST(count(DISTINCT CASE WHEN TRY_CAST(trim(CAST(comment AS VARCHAR)) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(CAST(comment AS VARCHAR)) AS DOUBLE) END) AS INTEGER) END AS n_distinct_numeric FROM panels
