-- Class-balancing weights of the training intake records.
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
tc AS (SELECT diagnosed_pa, count(*) AS n_c FROM split WHERE split = 'train' GROUP BY diagnosed_pa),
tn AS (SELECT sum(n_c) AS n, count(*) AS k FROM tc)
SELECT s.record_id, s.diagnosed_pa, CAST(tn.n AS DOUBLE) / (tn.k * tc.n_c) AS weight
FROM split s JOIN tc USING (diagnosed_pa), tn
WHERE s.split = 'train'
