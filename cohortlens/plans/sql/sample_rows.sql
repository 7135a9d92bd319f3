-- 200 intake records chosen by the smallest seeded hashes.
SELECT record_id, subject_id, recorded_at, age, sex, mcv, hemoglobin, b12_level, folate_level, intrinsic_factor_ab, fatigue_symptom, autoimmune_history, on_ppi, diagnosed_pa
FROM intake_records
ORDER BY CAST(('0x' || substr(md5('42:sample:' || CAST(record_id AS VARCHAR)), 1, 15)) AS BIGINT), record_id
LIMIT 200
