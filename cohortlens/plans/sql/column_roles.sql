-- Role of each non-label panel column: numeric, binary or categorical.
SELECT 'panel_id' AS column_name, 1 AS position, 'numeric' AS role
UNION ALL
SELECT 'subject_id' AS column_name, 2 AS position, 'numeric' AS role
UNION ALL
SELECT 'site_code' AS column_name, 3 AS position, CASE WHEN count_if(site_code IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(site_code AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
UNION ALL
SELECT 'collected_at' AS column_name, 4 AS position, CASE WHEN count_if(collected_at IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(collected_at AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
UNION ALL
SELECT 'ingested_at' AS column_name, 5 AS position, CASE WHEN count_if(ingested_at IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(ingested_at AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
UNION ALL
SELECT 'age' AS column_name, 6 AS position, 'numeric' AS role
UNION ALL
SELECT 'sex' AS column_name, 7 AS position, CASE WHEN count_if(sex IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(sex AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
UNION ALL
SELECT 'ppi_flag' AS column_name, 8 AS position, CASE WHEN count_if(ppi_flag IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(ppi_flag AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
UNION ALL
SELECT 'tube_type' AS column_name, 9 AS position, CASE WHEN count_if(tube_type IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(tube_type AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
UNION ALL
SELECT 'fasting' AS column_name, 10 AS position, CASE WHEN count_if(fasting IS NOT NULL AND NOT coalesce(CAST(CAST(fasting AS INTEGER) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
UNION ALL
SELECT 'haemoglobin' AS column_name, 11 AS position, 'numeric' AS role
UNION ALL
SELECT 'haematocrit' AS column_name, 12 AS position, 'numeric' AS role
UNION ALL
SELECT 'mcv' AS column_name, 13 AS position, 'numeric' AS role
UNION ALL
SELECT 'mch' AS column_name, 14 AS position, 'numeric' AS role
UNION ALL
SELECT 'mchc' AS column_name, 15 AS position, 'numeric' AS role
UNION ALL
SELECT 'rdw' AS column_name, 16 AS position, 'numeric' AS role
UNION ALL
SELECT 'wbc' AS column_name, 17 AS position, 'numeric' AS role
UNION ALL
SELECT 'platelets' AS column_name, 18 AS position, 'numeric' AS role
UNION ALL
SELECT 'serum_b12' AS column_name, 19 AS position, 'numeric' AS role
UNION ALL
SELECT 'folate' AS column_name, 20 AS position, 'numeric' AS role
UNION ALL
SELECT 'methylmalonic_acid' AS column_name, 21 AS position, 'numeric' AS role
UNION ALL
SELECT 'homocysteine' AS column_name, 22 AS position, 'numeric' AS role
UNION ALL
SELECT 'serum_iron' AS column_name, 23 AS position, 'numeric' AS role
UNION ALL
SELECT 'ferritin' AS column_name, 24 AS position, 'numeric' AS role
UNION ALL
SELECT 'tibc' AS column_name, 25 AS position, 'numeric' AS role
UNION ALL
SELECT 'transferrin_saturation' AS column_name, 26 AS position, 'numeric' AS role
UNION ALL
SELECT 'ldh' AS column_name, 27 AS position, 'numeric' AS role
UNION ALL
SELECT 'bilirubin' AS column_name, 28 AS position, 'numeric' AS role
UNION ALL
SELECT 'creatinine' AS column_name, 29 AS position, 'numeric' AS role
UNION ALL
SELECT 'alt' AS column_name, 30 AS position, 'numeric' AS role
UNION ALL
SELECT 'ast' AS column_name, 31 AS position, 'numeric' AS role
UNION ALL
SELECT 'comment' AS column_name, 32 AS position, CASE WHEN count_if(comment IS NOT NULL AND NOT coalesce(TRY_CAST(trim(CAST(comment AS VARCHAR)) AS DOUBLE) IN (0, 1), false)) = 0 THEN 'binary' ELSE 'categorical' END AS role FROM panels
