-- Pairs of intake records that may be one form entered twice, with the split of both.
WITH h AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 15)) AS BIGINT) AS hv
  FROM intake_records
),
sizes AS (
  SELECT diagnosed_pa, count(*) AS n_c FROM intake_records GROUP BY diagnosed_pa
),
tot AS (
  SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS n_test FROM sizes
),
shares AS (
  SELECT s.diagnosed_pa, CAST(t.n_test AS DOUBLE) * s.n_c / t.n AS exact_share,
         floor(CAST(t.n_test AS DOUBLE) * s.n_c / t.n) AS base, t.n_test
  FROM sizes s, tot t
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY exact_share - base DESC, diagnosed_pa) AS pos,
         n_test - sum(base) OVER () AS leftover
  FROM shares
),
quota AS (
  SELECT diagnosed_pa, CAST(base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS BIGINT) AS q FROM ordered
),
ranked AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.diagnosed_pa ORDER BY hv, record_id) - 1 AS class_rank, quota.q
  FROM h JOIN quota USING (diagnosed_pa)
),
split AS (
  SELECT *, CASE WHEN class_rank < q THEN 'test' ELSE 'train' END AS split,
         CASE WHEN class_rank >= q THEN class_rank - q END AS train_rank
  FROM ranked
)
SELECT a.record_id AS first_record_id, b.record_id AS second_record_id,
       a.split AS first_split, b.split AS second_split, a.split <> b.split AS leaks
FROM split a JOIN split b
  ON a.subject_id = b.subject_id AND a.diagnosed_pa = b.diagnosed_pa
  AND (a.recorded_at, a.record_id) < (b.recorded_at, b.record_id)
  AND coalesce(a.age = b.age, true)
  AND coalesce(a.sex = b.sex, true)
  AND coalesce(a.mcv = b.mcv OR isnan(a.mcv) OR isnan(b.mcv), true)
  AND coalesce(a.hemoglobin = b.hemoglobin OR isnan(a.hemoglobin) OR isnan(b.hemoglobin), true)
  AND coalesce(a.b12_level = b.b12_level OR isnan(a.b12_level) OR isnan(b.b12_level), true)
  AND coalesce(a.folate_level = b.folate_level OR isnan(a.folate_level) OR isnan(b.folate_level), true)
  AND coalesce(a.intrinsic_factor_ab = b.intrinsic_factor_ab, true)
  AND coalesce(a.fatigue_symptom = b.fatigue_symptom, true)
  AND coalesce(a.autoimmune_history = b.autoimmune_history, true)
  AND coalesce(a.on_ppi = b.on_ppi, true)
