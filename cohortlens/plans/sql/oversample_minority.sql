-- Training intake records with minority rows drawn with replacement until classes are equal.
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
),
train AS (SELECT * FROM split WHERE split = 'train'),
tc AS (SELECT diagnosed_pa, count(*) AS n_c FROM train GROUP BY diagnosed_pa),
minority AS (SELECT diagnosed_pa AS m, n_c AS n_min FROM tc ORDER BY n_c, diagnosed_pa LIMIT 1),
deficit AS (SELECT (SELECT max(n_c) FROM tc) - n_min AS d, n_min, m FROM minority WHERE (SELECT count(*) FROM tc) = 2),
draws AS (
  SELECT j, CAST(('0x' || substr(md5('42:draw:' || CAST(j AS VARCHAR)), 1, 15)) AS BIGINT) % n_min AS pick, m
  FROM deficit, range(0, d) AS r(j)
),
copies AS (
  SELECT t.*, CAST(row_number() OVER (PARTITION BY t.record_id ORDER BY dr.j) AS INTEGER) AS copy_no
  FROM draws dr JOIN train t ON t.diagnosed_pa = dr.m AND t.train_rank = dr.pick
),
over AS (
  SELECT *, 0 AS copy_no FROM train
  UNION ALL
  SELECT * FROM copies
)
SELECT CAST(copy_no AS INTEGER) AS copy_no, record_id, subject_id, recorded_at, age, sex, mcv, hemoglobin, b12_level, folate_level, intrinsic_factor_ab, fatigue_symptom, autoimmune_history, on_ppi, diagnosed_pa FROM over
