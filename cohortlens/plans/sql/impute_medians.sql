-- Numeric panel features with missing values replaced by the feature's median.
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
m AS (SELECT median(age) AS m_age, median(haemoglobin) AS m_haemoglobin, median(haematocrit) AS m_haematocrit, median(mcv) AS m_mcv, median(mch) AS m_mch, median(mchc) AS m_mchc, median(rdw) AS m_rdw, median(wbc) AS m_wbc, median(platelets) AS m_platelets, median(serum_b12) AS m_serum_b12, median(folate) AS m_folate, median(methylmalonic_acid) AS m_methylmalonic_acid, median(homocysteine) AS m_homocysteine, median(serum_iron) AS m_serum_iron, median(ferritin) AS m_ferritin, median(tibc) AS m_tibc, median(transferrin_saturation) AS m_transferrin_saturation, median(ldh) AS m_ldh, median(bilirubin) AS m_bilirubin, median(creatinine) AS m_creatinine, median(alt) AS m_alt, median(ast) AS m_ast FROM pv)
SELECT panel_id, ingested_at, diagnosed_pa, coalesce(age, m.m_age) AS age, coalesce(haemoglobin, m.m_haemoglobin) AS haemoglobin, coalesce(haematocrit, m.m_haematocrit) AS haematocrit, coalesce(mcv, m.m_mcv) AS mcv, coalesce(mch, m.m_mch) AS mch, coalesce(mchc, m.m_mchc) AS mchc, coalesce(rdw, m.m_rdw) AS rdw, coalesce(wbc, m.m_wbc) AS wbc, coalesce(platelets, m.m_platelets) AS platelets, coalesce(serum_b12, m.m_serum_b12) AS serum_b12, coalesce(folate, m.m_folate) AS folate, coalesce(methylmalonic_acid, m.m_methylmalonic_acid) AS methylmalonic_acid, coalesce(homocysteine, m.m_homocysteine) AS homocysteine, coalesce(serum_iron, m.m_serum_iron) AS serum_iron, coalesce(ferritin, m.m_ferritin) AS ferritin, coalesce(tibc, m.m_tibc) AS tibc, coalesce(transferrin_saturation, m.m_transferrin_saturation) AS transferrin_saturation, coalesce(ldh, m.m_ldh) AS ldh, coalesce(bilirubin, m.m_bilirubin) AS bilirubin, coalesce(creatinine, m.m_creatinine) AS creatinine, coalesce(alt, m.m_alt) AS alt, coalesce(ast, m.m_ast) AS ast
FROM pv, m
