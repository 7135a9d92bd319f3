-- Rows per non-null class and their percent of all panel rows.
SELECT diagnosed_pa,
       CAST(count(*) AS BIGINT) AS n,
       round_even(CAST(100 AS DOUBLE) * count(*) / (SELECT count(*) FROM panels), 2) AS pct
FROM panels
WHERE diagnosed_pa IS NOT NULL
GROUP BY diagnosed_pa
