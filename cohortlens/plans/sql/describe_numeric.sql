-- Missing percent, mean and sample sd per numeric panel feature, overall and per class.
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
SELECT 'age' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(age IS NULL) / count(*), 2) AS missing_pct, avg(age) AS overall_mean, stddev_samp(age) AS overall_sd, avg(age) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(age) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(age) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(age) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'haemoglobin' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(haemoglobin IS NULL) / count(*), 2) AS missing_pct, avg(haemoglobin) AS overall_mean, stddev_samp(haemoglobin) AS overall_sd, avg(haemoglobin) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(haemoglobin) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(haemoglobin) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(haemoglobin) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'haematocrit' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(haematocrit IS NULL) / count(*), 2) AS missing_pct, avg(haematocrit) AS overall_mean, stddev_samp(haematocrit) AS overall_sd, avg(haematocrit) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(haematocrit) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(haematocrit) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(haematocrit) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'mcv' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(mcv IS NULL) / count(*), 2) AS missing_pct, avg(mcv) AS overall_mean, stddev_samp(mcv) AS overall_sd, avg(mcv) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(mcv) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(mcv) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(mcv) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'mch' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(mch IS NULL) / count(*), 2) AS missing_pct, avg(mch) AS overall_mean, stddev_samp(mch) AS overall_sd, avg(mch) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(mch) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(mch) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(mch) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'mchc' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(mchc IS NULL) / count(*), 2) AS missing_pct, avg(mchc) AS overall_mean, stddev_samp(mchc) AS overall_sd, avg(mchc) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(mchc) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(mchc) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(mchc) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'rdw' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(rdw IS NULL) / count(*), 2) AS missing_pct, avg(rdw) AS overall_mean, stddev_samp(rdw) AS overall_sd, avg(rdw) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(rdw) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(rdw) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(rdw) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'wbc' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(wbc IS NULL) / count(*), 2) AS missing_pct, avg(wbc) AS overall_mean, stddev_samp(wbc) AS overall_sd, avg(wbc) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(wbc) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(wbc) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(wbc) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'platelets' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(platelets IS NULL) / count(*), 2) AS missing_pct, avg(platelets) AS overall_mean, stddev_samp(platelets) AS overall_sd, avg(platelets) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(platelets) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(platelets) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(platelets) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'serum_b12' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(serum_b12 IS NULL) / count(*), 2) AS missing_pct, avg(serum_b12) AS overall_mean, stddev_samp(serum_b12) AS overall_sd, avg(serum_b12) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(serum_b12) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(serum_b12) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(serum_b12) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'folate' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(folate IS NULL) / count(*), 2) AS missing_pct, avg(folate) AS overall_mean, stddev_samp(folate) AS overall_sd, avg(folate) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(folate) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(folate) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(folate) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'methylmalonic_acid' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(methylmalonic_acid IS NULL) / count(*), 2) AS missing_pct, avg(methylmalonic_acid) AS overall_mean, stddev_samp(methylmalonic_acid) AS overall_sd, avg(methylmalonic_acid) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(methylmalonic_acid) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(methylmalonic_acid) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(methylmalonic_acid) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'homocysteine' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(homocysteine IS NULL) / count(*), 2) AS missing_pct, avg(homocysteine) AS overall_mean, stddev_samp(homocysteine) AS overall_sd, avg(homocysteine) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(homocysteine) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(homocysteine) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(homocysteine) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'serum_iron' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(serum_iron IS NULL) / count(*), 2) AS missing_pct, avg(serum_iron) AS overall_mean, stddev_samp(serum_iron) AS overall_sd, avg(serum_iron) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(serum_iron) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(serum_iron) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(serum_iron) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'ferritin' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(ferritin IS NULL) / count(*), 2) AS missing_pct, avg(ferritin) AS overall_mean, stddev_samp(ferritin) AS overall_sd, avg(ferritin) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(ferritin) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(ferritin) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(ferritin) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'tibc' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(tibc IS NULL) / count(*), 2) AS missing_pct, avg(tibc) AS overall_mean, stddev_samp(tibc) AS overall_sd, avg(tibc) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(tibc) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(tibc) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(tibc) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'transferrin_saturation' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(transferrin_saturation IS NULL) / count(*), 2) AS missing_pct, avg(transferrin_saturation) AS overall_mean, stddev_samp(transferrin_saturation) AS overall_sd, avg(transferrin_saturation) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(transferrin_saturation) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(transferrin_saturation) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(transferrin_saturation) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'ldh' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(ldh IS NULL) / count(*), 2) AS missing_pct, avg(ldh) AS overall_mean, stddev_samp(ldh) AS overall_sd, avg(ldh) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(ldh) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(ldh) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(ldh) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'bilirubin' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(bilirubin IS NULL) / count(*), 2) AS missing_pct, avg(bilirubin) AS overall_mean, stddev_samp(bilirubin) AS overall_sd, avg(bilirubin) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(bilirubin) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(bilirubin) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(bilirubin) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'creatinine' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(creatinine IS NULL) / count(*), 2) AS missing_pct, avg(creatinine) AS overall_mean, stddev_samp(creatinine) AS overall_sd, avg(creatinine) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(creatinine) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(creatinine) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(creatinine) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'alt' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(alt IS NULL) / count(*), 2) AS missing_pct, avg(alt) AS overall_mean, stddev_samp(alt) AS overall_sd, avg(alt) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(alt) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(alt) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(alt) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
UNION ALL
SELECT 'ast' AS feature, 'numeric' AS type, round_even(CAST(100 AS DOUBLE) * count_if(ast IS NULL) / count(*), 2) AS missing_pct, avg(ast) AS overall_mean, stddev_samp(ast) AS overall_sd, avg(ast) FILTER (WHERE diagnosed_pa = 0) AS class0_mean, stddev_samp(ast) FILTER (WHERE diagnosed_pa = 0) AS class0_sd, avg(ast) FILTER (WHERE diagnosed_pa = 1) AS class1_mean, stddev_samp(ast) FILTER (WHERE diagnosed_pa = 1) AS class1_sd FROM pv
