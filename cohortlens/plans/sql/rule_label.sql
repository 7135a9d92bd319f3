-- Count of clinical criteria met by each intake record and the label at three or more.
SELECT record_id, s AS rule_score, CAST(CASE WHEN s >= 3 THEN 1 ELSE 0 END AS INTEGER) AS rule_label, diagnosed_pa
FROM (SELECT *, CAST((CASE WHEN b12_level < 200 THEN 1 ELSE 0 END) + (CASE WHEN mcv > 100 THEN 1 ELSE 0 END) + (CASE WHEN intrinsic_factor_ab = 1 THEN 1 ELSE 0 END) + (CASE WHEN fatigue_symptom = 1 THEN 1 ELSE 0 END) + (CASE WHEN autoimmune_history = 1 THEN 1 ELSE 0 END) AS INTEGER) AS s FROM intake_records)
