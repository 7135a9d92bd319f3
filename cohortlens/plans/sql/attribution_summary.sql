-- Top analytes per run by mean absolute logistic attribution.
WITH pv AS (SELECT panel_id, ingested_at, subject_id, CASE WHEN isnan(haemoglobin) THEN NULL ELSE haemoglobin END AS haemoglobin, CASE WHEN isnan(haematocrit) THEN NULL ELSE haematocrit END AS haematocrit, CASE WHEN isnan(mcv) THEN NULL ELSE mcv END AS mcv, CASE WHEN isnan(mch) THEN NULL ELSE mch END AS mch, CASE WHEN isnan(mchc) THEN NULL ELSE mchc END AS mchc, CASE WHEN isnan(rdw) THEN NULL ELSE rdw END AS rdw, CASE WHEN isnan(wbc) THEN NULL ELSE wbc END AS wbc, CASE WHEN isnan(platelets) THEN NULL ELSE platelets END AS platelets, CASE WHEN isnan(serum_b12) THEN NULL ELSE serum_b12 END AS serum_b12, CASE WHEN isnan(folate) THEN NULL ELSE folate END AS folate, CASE WHEN isnan(methylmalonic_acid) THEN NULL ELSE methylmalonic_acid END AS methylmalonic_acid, CASE WHEN isnan(homocysteine) THEN NULL ELSE homocysteine END AS homocysteine, CASE WHEN isnan(serum_iron) THEN NULL ELSE serum_iron END AS serum_iron, CASE WHEN isnan(ferritin) THEN NULL ELSE ferritin END AS ferritin, CASE WHEN isnan(tibc) THEN NULL ELSE tibc END AS tibc, CASE WHEN isnan(transferrin_saturation) THEN NULL ELSE transferrin_saturation END AS transferrin_saturation, CASE WHEN isnan(ldh) THEN NULL ELSE ldh END AS ldh, CASE WHEN isnan(bilirubin) THEN NULL ELSE bilirubin END AS bilirubin, CASE WHEN isnan(creatinine) THEN NULL ELSE creatinine END AS creatinine, CASE WHEN isnan(alt) THEN NULL ELSE alt END AS alt, CASE WHEN isnan(ast) THEN NULL ELSE ast END AS ast FROM panels),
means AS (SELECT 'haemoglobin' AS feature, avg(haemoglobin) AS m FROM pv UNION ALL SELECT 'haematocrit' AS feature, avg(haematocrit) AS m FROM pv UNION ALL SELECT 'mcv' AS feature, avg(mcv) AS m FROM pv UNION ALL SELECT 'mch' AS feature, avg(mch) AS m FROM pv UNION ALL SELECT 'mchc' AS feature, avg(mchc) AS m FROM pv UNION ALL SELECT 'rdw' AS feature, avg(rdw) AS m FROM pv UNION ALL SELECT 'wbc' AS feature, avg(wbc) AS m FROM pv UNION ALL SELECT 'platelets' AS feature, avg(platelets) AS m FROM pv UNION ALL SELECT 'serum_b12' AS feature, avg(serum_b12) AS m FROM pv UNION ALL SELECT 'folate' AS feature, avg(folate) AS m FROM pv UNION ALL SELECT 'methylmalonic_acid' AS feature, avg(methylmalonic_acid) AS m FROM pv UNION ALL SELECT 'homocysteine' AS feature, avg(homocysteine) AS m FROM pv UNION ALL SELECT 'serum_iron' AS feature, avg(serum_iron) AS m FROM pv UNION ALL SELECT 'ferritin' AS feature, avg(ferritin) AS m FROM pv UNION ALL SELECT 'tibc' AS feature, avg(tibc) AS m FROM pv UNION ALL SELECT 'transferrin_saturation' AS feature, avg(transferrin_saturation) AS m FROM pv UNION ALL SELECT 'ldh' AS feature, avg(ldh) AS m FROM pv UNION ALL SELECT 'bilirubin' AS feature, avg(bilirubin) AS m FROM pv UNION ALL SELECT 'creatinine' AS feature, avg(creatinine) AS m FROM pv UNION ALL SELECT 'alt' AS feature, avg(alt) AS m FROM pv UNION ALL SELECT 'ast' AS feature, avg(ast) AS m FROM pv),
coef AS (SELECT run_id, term AS feature, value AS w FROM fitted_terms WHERE family = 'logistic' AND kind = 'coefficient'),
icpt AS (SELECT run_id, first(value) AS b FROM fitted_terms WHERE family = 'logistic' AND kind = 'intercept' GROUP BY run_id),
base AS (SELECT c.run_id, coalesce(max(i.b), 0) + sum(c.w * m.m) AS base_value FROM coef c JOIN means m USING (feature) LEFT JOIN icpt i USING (run_id) GROUP BY c.run_id),
subj AS (SELECT DISTINCT run_id, subject_id FROM predictions WHERE family = 'logistic'),
pts AS (SELECT DISTINCT ON (panel_id, ingested_at) * FROM pv),
long AS (
  SELECT run_id, panel_id, ingested_at, feature, x
  FROM (UNPIVOT (SELECT s.run_id, p.* FROM subj s JOIN pts p USING (subject_id)) ON haemoglobin, haematocrit, mcv, mch, mchc, rdw, wbc, platelets, serum_b12, folate, methylmalonic_acid, homocysteine, serum_iron, ferritin, tibc, transferrin_saturation, ldh, bilirubin, creatinine, alt, ast INTO NAME feature VALUE x)
),
rows_all AS (
  SELECT s.run_id, p.panel_id, p.ingested_at FROM subj s JOIN pts p USING (subject_id)
),
att AS (
  SELECT r.run_id, r.panel_id, r.ingested_at, c.feature, c.w * (l.x - m.m) AS attribution, b.base_value
  FROM rows_all r JOIN coef c USING (run_id) JOIN means m USING (feature) JOIN base b USING (run_id)
  LEFT JOIN long l ON l.run_id = r.run_id AND l.panel_id = r.panel_id AND l.ingested_at = r.ingested_at AND l.feature = c.feature
),
agg AS (SELECT run_id, feature, avg(abs(attribution)) AS mean_abs, CAST(count(attribution) AS BIGINT) AS n FROM att GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY mean_abs DESC NULLS LAST, feature) AS INTEGER) AS rank FROM agg)
SELECT * FROM rk WHERE rank <= 25
