-- Numeric panel features standardised with their mean and population sd.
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
m AS (SELECT avg(age) AS a_age, stddev_pop(age) AS s_age, avg(haemoglobin) AS a_haemoglobin, stddev_pop(haemoglobin) AS s_haemoglobin, avg(haematocrit) AS a_haematocrit, stddev_pop(haematocrit) AS s_haematocrit, avg(mcv) AS a_mcv, stddev_pop(mcv) AS s_mcv, avg(mch) AS a_mch, stddev_pop(mch) AS s_mch, avg(mchc) AS a_mchc, stddev_pop(mchc) AS s_mchc, avg(rdw) AS a_rdw, stddev_pop(rdw) AS s_rdw, avg(wbc) AS a_wbc, stddev_pop(wbc) AS s_wbc, avg(platelets) AS a_platelets, stddev_pop(platelets) AS s_platelets, avg(serum_b12) AS a_serum_b12, stddev_pop(serum_b12) AS s_serum_b12, avg(folate) AS a_folate, stddev_pop(folate) AS s_folate, avg(methylmalonic_acid) AS a_methylmalonic_acid, stddev_pop(methylmalonic_acid) AS s_methylmalonic_acid, avg(homocysteine) AS a_homocysteine, stddev_pop(homocysteine) AS s_homocysteine, avg(serum_iron) AS a_serum_iron, stddev_pop(serum_iron) AS s_serum_iron, avg(ferritin) AS a_ferritin, stddev_pop(ferritin) AS s_ferritin, avg(tibc) AS a_tibc, stddev_pop(tibc) AS s_tibc, avg(transferrin_saturation) AS a_transferrin_saturation, stddev_pop(transferrin_saturation) AS s_transferrin_saturation, avg(ldh) AS a_ldh, stddev_pop(ldh) AS s_ldh, avg(bilirubin) AS a_bilirubin, stddev_pop(bilirubin) AS s_bilirubin, avg(creatinine) AS a_creatinine, stddev_pop(creatinine) AS s_creatinine, avg(alt) AS a_alt, stddev_pop(alt) AS s_alt, avg(ast) AS a_ast, stddev_pop(ast) AS s_ast FROM pv)
SELECT panel_id, ingested_at, diagnosed_pa, CASE WHEN m.s_age = 0 THEN CASE WHEN age IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (age - m.a_age) / m.s_age END AS age, CASE WHEN m.s_haemoglobin = 0 THEN CASE WHEN haemoglobin IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (haemoglobin - m.a_haemoglobin) / m.s_haemoglobin END AS haemoglobin, CASE WHEN m.s_haematocrit = 0 THEN CASE WHEN haematocrit IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (haematocrit - m.a_haematocrit) / m.s_haematocrit END AS haematocrit, CASE WHEN m.s_mcv = 0 THEN CASE WHEN mcv IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (mcv - m.a_mcv) / m.s_mcv END AS mcv, CASE WHEN m.s_mch = 0 THEN CASE WHEN mch IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (mch - m.a_mch) / m.s_mch END AS mch, CASE WHEN m.s_mchc = 0 THEN CASE WHEN mchc IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (mchc - m.a_mchc) / m.s_mchc END AS mchc, CASE WHEN m.s_rdw = 0 THEN CASE WHEN rdw IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (rdw - m.a_rdw) / m.s_rdw END AS rdw, CASE WHEN m.s_wbc = 0 THEN CASE WHEN wbc IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (wbc - m.a_wbc) / m.s_wbc END AS wbc, CASE WHEN m.s_platelets = 0 THEN CASE WHEN platelets IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (platelets - m.a_platelets) / m.s_platelets END AS platelets, CASE WHEN m.s_serum_b12 = 0 THEN CASE WHEN serum_b12 IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (serum_b12 - m.a_serum_b12) / m.s_serum_b12 END AS serum_b12, CASE WHEN m.s_folate = 0 THEN CASE WHEN folate IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (folate - m.a_folate) / m.s_folate END AS folate, CASE WHEN m.s_methylmalonic_acid = 0 THEN CASE WHEN methylmalonic_acid IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (methylmalonic_acid - m.a_methylmalonic_acid) / m.s_methylmalonic_acid END AS methylmalonic_acid, CASE WHEN m.s_homocysteine = 0 THEN CASE WHEN homocysteine IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (homocysteine - m.a_homocysteine) / m.s_homocysteine END AS homocysteine, CASE WHEN m.s_serum_iron = 0 THEN CASE WHEN serum_iron IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (serum_iron - m.a_serum_iron) / m.s_serum_iron END AS serum_iron, CASE WHEN m.s_ferritin = 0 THEN CASE WHEN ferritin IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (ferritin - m.a_ferritin) / m.s_ferritin END AS ferritin, CASE WHEN m.s_tibc = 0 THEN CASE WHEN tibc IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (tibc - m.a_tibc) / m.s_tibc END AS tibc, CASE WHEN m.s_transferrin_saturation = 0 THEN CASE WHEN transferrin_saturation IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (transferrin_saturation - m.a_transferrin_saturation) / m.s_transferrin_saturation END AS transferrin_saturation, CASE WHEN m.s_ldh = 0 THEN CASE WHEN ldh IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (ldh - m.a_ldh) / m.s_ldh END AS ldh, CASE WHEN m.s_bilirubin = 0 THEN CASE WHEN bilirubin IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (bilirubin - m.a_bilirubin) / m.s_bilirubin END AS bilirubin, CASE WHEN m.s_creatinine = 0 THEN CASE WHEN creatinine IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (creatinine - m.a_creatinine) / m.s_creatinine END AS creatinine, CASE WHEN m.s_alt = 0 THEN CASE WHEN alt IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (alt - m.a_alt) / m.s_alt END AS alt, CASE WHEN m.s_ast = 0 THEN CASE WHEN ast IS NOT NULL THEN CAST(0 AS DOUBLE) END ELSE (ast - m.a_ast) / m.s_ast END AS ast
FROM pv, m
