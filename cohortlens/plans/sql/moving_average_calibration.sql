-- Reliability points per run and family smoothed by a centred moving average with edge padding.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob
  FROM predictions
  WHERE prob IS NOT NULL AND NOT isnan(prob)
),
b AS (
  SELECT run_id, family, label, prob, CAST((CASE WHEN 1 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 2 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 3 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 4 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 5 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 6 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 7 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 8 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 9 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 10 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 11 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 12 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 13 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 14 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 15 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 16 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 17 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 18 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) + (CASE WHEN 19 * (CAST(1 AS DOUBLE) / 20) < prob THEN 1 ELSE 0 END) AS INTEGER) AS bin FROM s
),
rb AS (
  SELECT run_id, family, bin, avg(prob) AS mean_prob, avg(CAST(label AS DOUBLE)) AS frac_pos, CAST(count(*) AS BIGINT) AS n
  FROM b GROUP BY run_id, family, bin
),
pts AS (
  SELECT run_id, family, bin, mean_prob AS x, frac_pos AS y,
         row_number() OVER (PARTITION BY run_id, family ORDER BY mean_prob, bin) - 1 AS i,
         count(*) OVER (PARTITION BY run_id, family) AS m
  FROM rb
),
wd AS (
  SELECT *, CASE WHEN greatest(3, floor(m * 0.25)) % 2 = 0 THEN greatest(3, floor(m * 0.25)) + 1 ELSE greatest(3, floor(m * 0.25)) END AS w FROM pts
),
hw AS (SELECT *, CAST((w - 1) / 2 AS BIGINT) AS h FROM wd),
ends AS (
  SELECT run_id, family, max(CASE WHEN i = 0 THEN y END) AS y_first, max(CASE WHEN i = m - 1 THEN y END) AS y_last FROM pts GROUP BY ALL
)
SELECT a.run_id, a.family, a.bin, a.x,
       (sum(b.y) + greatest(0, a.h - a.i) * max(e.y_first) + greatest(0, a.i + a.h - (a.m - 1)) * max(e.y_last)) / a.w AS smoothed
FROM hw a JOIN pts b ON a.run_id = b.run_id AND a.family = b.family AND abs(b.i - a.i) <= a.h
JOIN ends e ON e.run_id = a.run_id AND e.family = a.family
GROUP BY a.run_id, a.family, a.bin, a.x, a.h, a.i, a.m, a.w
