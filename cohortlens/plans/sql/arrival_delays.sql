-- Rows, late arrivals (over one day after collection), their percent and delays per laboratory site.
WITH d AS (
  SELECT site_code, (epoch_us(ingested_at) - epoch_us(collected_at)) / CAST(86400000000 AS DOUBLE) AS delay
  FROM panels
)
SELECT site_code, CAST(count(*) AS BIGINT) AS n, CAST(count_if(delay > 1.0) AS BIGINT) AS n_late,
       round_even(CAST(100 AS DOUBLE) * count_if(delay > 1.0) / count(*), 2) AS late_pct,
       avg(delay) AS mean_delay_days, max(delay) AS max_delay_days
FROM d GROUP BY site_code
