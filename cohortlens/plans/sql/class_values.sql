-- Non-null numeric panel values within each class, in long form.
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
SELECT feature, diagnosed_pa, value FROM (UNPIVOT (SELECT diagnosed_pa, age, haemoglobin, haematocrit, mcv, mch, mchc, rdw, wbc, platelets, serum_b12, folate, methylmalonic_acid, homocysteine, serum_iron, ferritin, tibc, transferrin_saturation, ldh, bilirubin, creatinine, alt, ast FROM pv WHERE diagnosed_pa IS NOT NULL) ON age, haemoglobin, haematocrit, mcv, mch, mchc, rdw, wbc, platelets, serum_b12, folate, methylmalonic_acid, homocysteine, serum_iron, ferritin, tibc, transferrin_saturation, ldh, bilirubin, creatinine, alt, ast INTO NAME feature VALUE value)
WHERE value IS NOT NULL
