-- Smallest over largest class count of the panel label.
WITH c AS (
  SELECT diagnosed_pa, count(*) AS n FROM panels WHERE diagnosed_pa IS NOT NULL GROUP BY diagnosed_pa
)
SELECT CAST(count(*) AS INTEGER) AS n_classes,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN count(*) = 1 THEN CAST(1 AS DOUBLE)
            ELSE round_even(CAST(min(n) AS DOUBLE) / max(n), 4) END AS ratio,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN count(*) = 1 THEN CAST(0 AS DOUBLE)
            ELSE CAST(100 AS DOUBLE) * min(n) / max(n) END AS ratio_pct
FROM c
