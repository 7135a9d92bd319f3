-- Percent of null (or NaN) values per panel column.
SELECT 'panel_id' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(panel_id IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'subject_id' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(subject_id IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'site_code' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(site_code IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'collected_at' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(collected_at IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'ingested_at' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(ingested_at IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'age' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(age IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'sex' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(sex IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'ppi_flag' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(ppi_flag IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'tube_type' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(tube_type IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'fasting' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(fasting IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'haemoglobin' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((haemoglobin IS NULL OR isnan(haemoglobin))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'haematocrit' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((haematocrit IS NULL OR isnan(haematocrit))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'mcv' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((mcv IS NULL OR isnan(mcv))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'mch' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((mch IS NULL OR isnan(mch))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'mchc' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((mchc IS NULL OR isnan(mchc))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'rdw' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((rdw IS NULL OR isnan(rdw))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'wbc' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((wbc IS NULL OR isnan(wbc))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'platelets' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((platelets IS NULL OR isnan(platelets))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'serum_b12' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((serum_b12 IS NULL OR isnan(serum_b12))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'folate' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((folate IS NULL OR isnan(folate))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'methylmalonic_acid' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((methylmalonic_acid IS NULL OR isnan(methylmalonic_acid))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'homocysteine' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((homocysteine IS NULL OR isnan(homocysteine))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'serum_iron' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((serum_iron IS NULL OR isnan(serum_iron))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'ferritin' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((ferritin IS NULL OR isnan(ferritin))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'tibc' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((tibc IS NULL OR isnan(tibc))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'transferrin_saturation' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((transferrin_saturation IS NULL OR isnan(transferrin_saturation))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'ldh' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((ldh IS NULL OR isnan(ldh))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'bilirubin' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((bilirubin IS NULL OR isnan(bilirubin))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'creatinine' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((creatinine IS NULL OR isnan(creatinine))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'alt' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((alt IS NULL OR isnan(alt))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'ast' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if((ast IS NULL OR isnan(ast))) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'comment' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(comment IS NULL) / count(*), 2) AS missing_pct FROM panels
UNION ALL
SELECT 'diagnosed_pa' AS column_name, round_even(CAST(100 AS DOUBLE) * count_if(diagnosed_pa IS NULL) / count(*), 2) AS missing_pct FROM panels
