-- Shannon entropy of the panel label, plain and in clipped binary form.
WITH c AS (
  SELECT diagnosed_pa, count(*) AS n FROM panels WHERE diagnosed_pa IS NOT NULL GROUP BY diagnosed_pa
), p AS (
  SELECT diagnosed_pa, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) AS p FROM c
), q AS (
  SELECT least(greatest(coalesce(sum(p) FILTER (WHERE diagnosed_pa = 1), 0), 1e-12), 1 - 1e-12) AS q,
         -sum(p * log2(p)) AS h,
         count(*) AS k
  FROM p
)
SELECT CASE WHEN k = 0 THEN NULL ELSE round_even(abs(h), 4) END AS entropy_bits,
       CASE WHEN k = 0 THEN NULL ELSE -(q * log2(q) + (1 - q) * log2(1 - q)) END AS binary_entropy_bits
FROM q
