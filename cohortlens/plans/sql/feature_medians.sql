-- Exact median per numeric panel feature, overall and per class.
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
SELECT 'age' AS feature, median(age) AS median_all, median(age) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(age) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'haemoglobin' AS feature, median(haemoglobin) AS median_all, median(haemoglobin) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(haemoglobin) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'haematocrit' AS feature, median(haematocrit) AS median_all, median(haematocrit) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(haematocrit) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'mcv' AS feature, median(mcv) AS median_all, median(mcv) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(mcv) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'mch' AS feature, median(mch) AS median_all, median(mch) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(mch) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'mchc' AS feature, median(mchc) AS median_all, median(mchc) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(mchc) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'rdw' AS feature, median(rdw) AS median_all, median(rdw) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(rdw) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'wbc' AS feature, median(wbc) AS median_all, median(wbc) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(wbc) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'platelets' AS feature, median(platelets) AS median_all, median(platelets) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(platelets) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'serum_b12' AS feature, median(serum_b12) AS median_all, median(serum_b12) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(serum_b12) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'folate' AS feature, median(folate) AS median_all, median(folate) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(folate) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'methylmalonic_acid' AS feature, median(methylmalonic_acid) AS median_all, median(methylmalonic_acid) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(methylmalonic_acid) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'homocysteine' AS feature, median(homocysteine) AS median_all, median(homocysteine) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(homocysteine) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'serum_iron' AS feature, median(serum_iron) AS median_all, median(serum_iron) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(serum_iron) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'ferritin' AS feature, median(ferritin) AS median_all, median(ferritin) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(ferritin) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'tibc' AS feature, median(tibc) AS median_all, median(tibc) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(tibc) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'transferrin_saturation' AS feature, median(transferrin_saturation) AS median_all, median(transferrin_saturation) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(transferrin_saturation) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'ldh' AS feature, median(ldh) AS median_all, median(ldh) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(ldh) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'bilirubin' AS feature, median(bilirubin) AS median_all, median(bilirubin) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(bilirubin) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'creatinine' AS feature, median(creatinine) AS median_all, median(creatinine) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(creatinine) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'alt' AS feature, median(alt) AS median_all, median(alt) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(alt) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
UNION ALL
SELECT 'ast' AS feature, median(ast) AS median_all, median(ast) FILTER (WHERE diagnosed_pa = 0) AS median_class0, median(ast) FILTER (WHERE diagnosed_pa = 1) AS median_class1 FROM pv
