-- Intake records in seeded random order with fresh row numbers.
SELECT CAST(row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:shuffle:' || CAST(record_id AS VARCHAR)), 1, 15)) AS BIGINT), record_id) - 1 AS BIGINT) AS row_no,
       record_id, subject_id, recorded_at, age, sex, mcv, hemoglobin, b12_level, folate_level, intrinsic_factor_ab, fatigue_symptom, autoimmune_history, on_ppi, diagnosed_pa
FROM intake_records
