-- Percent of exact zeros per numeric panel feature.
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
)
SELECT 'age' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(age = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'haemoglobin' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(haemoglobin = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'haematocrit' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(haematocrit = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'mcv' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(mcv = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'mch' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(mch = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'mchc' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(mchc = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'rdw' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(rdw = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'wbc' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(wbc = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'platelets' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(platelets = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'serum_b12' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(serum_b12 = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'folate' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(folate = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'methylmalonic_acid' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(methylmalonic_acid = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'homocysteine' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(homocysteine = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'serum_iron' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(serum_iron = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'ferritin' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(ferritin = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'tibc' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(tibc = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'transferrin_saturation' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(transferrin_saturation = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'ldh' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(ldh = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'bilirubin' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(bilirubin = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'creatinine' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(creatinine = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'alt' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(alt = 0) / count(*), 2) AS zero_pct FROM pv
UNION ALL
SELECT 'ast' AS feature, round_even(CAST(100 AS DOUBLE) * count_if(ast = 0) / count(*), 2) AS zero_pct FROM pv
