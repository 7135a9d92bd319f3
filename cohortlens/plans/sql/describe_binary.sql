-- Percent of ones per binary-like panel feature, overall and per class.
WITH pv AS (
  SELECT panel_id,
         ingested_at,
         site_code,
         diagnosed_pa,
         sex,
         ppi_flag,
         tube_type,
         fasting,
         CAST(age AS DOUBLE) AS age,
         CASE WHEN isnan(haemoglobin) THEN NULL ELSE haemoglobin END AS haemoglobin,
         CASE WHEN isnan(haematocrit) THEN NULL ELSE haematocrit END AS haematocrit,
         CASE WHEN isnan(mcv) THEN NULL ELSE mcv END AS mcv,
         CASE WHEN isnan(mch) THEN NULL ELSE mch END AS mch,
         CASE WHEN isnan(mchc) THEN NULL ELSE mchc END AS mchc,
         CASE WHEN isnan(rdw) THEN NULL ELSE rdw END AS rdw,
         CASE WHEN isnan(wbc) THEN NULL ELSE wbc END AS wbc,
         CASE WHEN isnan(platelets) THEN NULL ELSE platelets END AS platelets,
         CASE WHEN isnan(serum_b12) THEN NULL ELSE serum_b12 END AS serum_b12,
         CASE WHEN isnan(folate) THEN NULL ELSE folate END AS folate,
         CASE WHEN isnan(methylmalonic_acid) THEN NULL ELSE methylmalonic_acid END AS methylmalonic_acid,
         CASE WHEN isnan(homocysteine) THEN NULL ELSE homocysteine END AS homocysteine,
         CASE WHEN isnan(serum_iron) THEN NULL ELSE serum_iron END AS serum_iron,
         CASE WHEN isnan(ferritin) THEN NULL ELSE ferritin END AS ferritin,
         CASE WHEN isnan(tibc) THEN NULL ELSE tibc END AS tibc,
         CASE WHEN isnan(transferrin_saturation) THEN NULL ELSE transferrin_saturation END AS transferrin_saturation,
         CASE WHEN isnan(ldh) THEN NULL ELSE ldh END AS ldh,
         CASE WHEN isnan(bilirubin) THEN NULL ELSE bilirubin END AS bilirubin,
         CASE WHEN isnan(creatinine) THEN NULL ELSE creatinine END AS creatinine,
         CASE WHEN isnan(alt) THEN NULL ELSE alt END AS alt,
         CASE WHEN isnan(ast) THEN NULL ELSE ast END AS ast
  FROM panels
),
roles AS (
  SELECT 'sex' AS feature, 0 AS pos, count_if(sex IS NOT NULL AND NOT coalesce(TRY_CAST(trim(sex) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
  UNION ALL
  SELECT 'ppi_flag' AS feature, 1 AS pos, count_if(ppi_flag IS NOT NULL AND NOT coalesce(TRY_CAST(trim(ppi_flag) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
  UNION ALL
  SELECT 'tube_type' AS feature, 2 AS pos, count_if(tube_type IS NOT NULL AND NOT coalesce(TRY_CAST(trim(tube_type) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
  UNION ALL
  SELECT 'fasting' AS feature, 3 AS pos, count_if(fasting IS NOT NULL AND NOT coalesce(CAST(CAST(fasting AS INTEGER) AS DOUBLE) IN (0, 1), false)) = 0 AS is_binary FROM panels
),
b AS (
  SELECT 'sex' AS feature, 0 AS pos, 'binary' AS type, round_even(CAST(100 AS DOUBLE) * count_if(sex IS NULL) / count(*), 2) AS missing_pct, 100 * avg(TRY_CAST(trim(sex) AS DOUBLE)) AS overall_pct1, 100 * avg(TRY_CAST(trim(sex) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 0) AS class0_pct1, 100 * avg(TRY_CAST(trim(sex) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 1) AS class1_pct1 FROM pv
  UNION ALL
  SELECT 'ppi_flag' AS feature, 1 AS pos, 'binary' AS type, round_even(CAST(100 AS DOUBLE) * count_if(ppi_flag IS NULL) / count(*), 2) AS missing_pct, 100 * avg(TRY_CAST(trim(ppi_flag) AS DOUBLE)) AS overall_pct1, 100 * avg(TRY_CAST(trim(ppi_flag) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 0) AS class0_pct1, 100 * avg(TRY_CAST(trim(ppi_flag) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 1) AS class1_pct1 FROM pv
  UNION ALL
  SELECT 'tube_type' AS feature, 2 AS pos, 'binary' AS type, round_even(CAST(100 AS DOUBLE) * count_if(tube_type IS NULL) / count(*), 2) AS missing_pct, 100 * avg(TRY_CAST(trim(tube_type) AS DOUBLE)) AS overall_pct1, 100 * avg(TRY_CAST(trim(tube_type) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 0) AS class0_pct1, 100 * avg(TRY_CAST(trim(tube_type) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 1) AS class1_pct1 FROM pv
  UNION ALL
  SELECT 'fasting' AS feature, 3 AS pos, 'binary' AS type, round_even(CAST(100 AS DOUBLE) * count_if(fasting IS NULL) / count(*), 2) AS missing_pct, 100 * avg(CAST(CAST(fasting AS INTEGER) AS DOUBLE)) AS overall_pct1, 100 * avg(CAST(CAST(fasting AS INTEGER) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 0) AS class0_pct1, 100 * avg(CAST(CAST(fasting AS INTEGER) AS DOUBLE)) FILTER (WHERE diagnosed_pa = 1) AS class1_pct1 FROM pv
)
SELECT b.feature, b.type, b.missing_pct, b.overall_pct1, b.class0_pct1, b.class1_pct1
FROM b JOIN roles r USING (feature)
WHERE r.is_binary
