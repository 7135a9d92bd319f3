-- Counts of probabilities in twenty left-closed bins on [0, 1] per run and family.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
),
i0 AS (SELECT run_id, family, prob, CAST(trunc(prob * 20) AS BIGINT) AS i FROM s WHERE prob >= 0 AND prob <= 1),
i1 AS (SELECT run_id, family, prob, CASE WHEN i = 20 THEN 19 ELSE i END AS i FROM i0),
i2 AS (SELECT run_id, family, prob, CASE WHEN prob < i / CAST(20 AS DOUBLE) THEN i - 1 ELSE i END AS i FROM i1),
i3 AS (SELECT run_id, family, CASE WHEN i <> 19 AND prob >= (i + 1) / CAST(20 AS DOUBLE) THEN i + 1 ELSE i END AS i FROM i2),
cnt AS (SELECT run_id, family, i, count(*) AS n FROM i3 GROUP BY ALL),
grid AS (SELECT DISTINCT run_id, family, g.i FROM s, range(0, 20) AS g(i))
SELECT grid.run_id, grid.family, CAST(grid.i AS INTEGER) AS bin, grid.i / CAST(20 AS DOUBLE) AS lo,
       CASE WHEN grid.i = 19 THEN CAST(1 AS DOUBLE) ELSE (grid.i + 1) / CAST(20 AS DOUBLE) END AS hi,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN cnt USING (run_id, family, i)
