-- Test metrics of every run and family for the site of each subject's last panel before the scoring.
WITH s AS (
  SELECT DISTINCT ON (run_id, family, subject_id) run_id, family, subject_id, label, prob, scored_at
  FROM predictions WHERE prob IS NOT NULL AND NOT isnan(prob)
),
placed AS (
  SELECT s.*, p.site_code
  FROM s LEFT JOIN panels p ON p.subject_id = s.subject_id AND p.collected_at <= s.scored_at
  QUALIFY row_number() OVER (PARTITION BY s.run_id, s.family, s.subject_id ORDER BY p.collected_at DESC NULLS LAST, p.ingested_at DESC, p.panel_id DESC) = 1
),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, family, site_code, prob) - 1) / 2 AS place
  FROM placed WINDOW w AS (PARTITION BY run_id, family, site_code ORDER BY prob)
),
sums AS (
  SELECT run_id, family, site_code, count(*) AS n, count_if(label = 1) AS positives, avg(prob) AS mean_prob,
         sum(CASE WHEN label = 1 THEN place END) AS places,
         avg(-ln(CASE WHEN label = 1 THEN greatest(prob, 2.220446049250313e-16) ELSE 1 - least(prob, 1 - 2.220446049250313e-16) END)) AS log_loss
  FROM ranked GROUP BY ALL
)
SELECT run_id, family, site_code, n, CAST(positives AS BIGINT) AS positives, mean_prob,
       (places - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auc, log_loss
FROM sums
