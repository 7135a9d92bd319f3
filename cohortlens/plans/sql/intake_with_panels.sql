-- Each intake form with the subject's newest panel that had arrived when the form was entered.
WITH known AS (
  SELECT i.record_id, p.*,
         row_number() OVER (PARTITION BY i.record_id ORDER BY p.collected_at DESC, p.ingested_at DESC, p.panel_id DESC) AS place
  FROM intake_records i JOIN panels p ON p.subject_id = i.subject_id AND p.ingested_at <= i.recorded_at
),
newest AS (
  SELECT record_id, panel_id, ingested_at AS panel_ingested_at, collected_at,
         COLUMNS('^(haemoglobin|haematocrit|mcv|mch|mchc|rdw|wbc|platelets|serum_b12|folate|methylmalonic_acid|homocysteine|serum_iron|ferritin|tibc|transferrin_saturation|ldh|bilirubin|creatinine|alt|ast)$') AS 'panel_\0'
  FROM known WHERE place = 1
)
SELECT i.* EXCLUDE (diagnosed_pa), n.panel_id, n.panel_ingested_at,
       date_diff('microsecond', n.collected_at, i.recorded_at) / 86400e6 AS panel_age_days,
       n.* EXCLUDE (record_id, panel_id, panel_ingested_at, collected_at), i.diagnosed_pa
FROM intake_records i LEFT JOIN newest n USING (record_id)
