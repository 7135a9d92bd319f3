-- Rule label against the recorded diagnosis of intake records.
WITH r AS (SELECT diagnosed_pa AS y, CASE WHEN CAST((CASE WHEN b12_level < 200 THEN 1 ELSE 0 END) + (CASE WHEN mcv > 100 THEN 1 ELSE 0 END) + (CASE WHEN intrinsic_factor_ab = 1 THEN 1 ELSE 0 END) + (CASE WHEN fatigue_symptom = 1 THEN 1 ELSE 0 END) + (CASE WHEN autoimmune_history = 1 THEN 1 ELSE 0 END) AS INTEGER) >= 3 THEN 1 ELSE 0 END AS l FROM intake_records)
SELECT CAST(count_if(l = 0 AND y = 0) AS BIGINT) AS tn, CAST(count_if(l = 1 AND y = 0) AS BIGINT) AS fp,
       CAST(count_if(l = 0 AND y = 1) AS BIGINT) AS fn, CAST(count_if(l = 1 AND y = 1) AS BIGINT) AS tp,
       CAST(count_if(l = y) AS DOUBLE) / count(*) AS agreement
FROM r
