-- Best cross-validation loss per family and hyperparameter value, with baselines for families lacking it.
WITH d AS (
  SELECT DISTINCT ON (run_id, family, param_set_index, fold) * FROM search_results
),
cv AS (
  SELECT run_id, family, param_set_index, min(params) AS params, CAST(count(DISTINCT fold) AS INTEGER) AS n_folds,
         avg(fit_time) AS mean_fit_time, stddev_pop(fit_time) AS std_fit_time,
         avg(score_time) AS mean_score_time, stddev_pop(score_time) AS std_score_time,
         CASE WHEN count(test_score) = count(*) THEN avg(test_score) END AS mean_test_score,
         CASE WHEN count(test_score) = count(*) THEN stddev_pop(test_score) END AS std_test_score,
         avg(train_score) AS mean_train_score, stddev_pop(train_score) AS std_train_score
  FROM d GROUP BY run_id, family, param_set_index
),
cvr AS (
  SELECT *, -mean_test_score AS mean_loss,
         CAST(rank() OVER (PARTITION BY run_id, family ORDER BY mean_test_score DESC NULLS LAST) AS INTEGER) AS rank_test_score
  FROM cv
),
ex AS (
  SELECT run_id, family, param_set_index, mean_loss, j.key AS param,
         CASE WHEN json_type(j.value) = 'NULL' THEN NULL
              WHEN json_type(j.value) = 'VARCHAR' THEN json_extract_string(j.value, '$')
              ELSE CAST(j.value AS VARCHAR) END AS value
  FROM cvr, json_each(cvr.params) AS j
),
vals AS (SELECT DISTINCT run_id, param, value FROM ex),
keep AS (SELECT run_id, param FROM vals GROUP BY ALL HAVING count(*) >= 2),
fam AS (SELECT DISTINCT run_id, family FROM cvr),
grid AS (SELECT v.run_id, v.param, v.value, f.family FROM vals v JOIN keep USING (run_id, param) JOIN fam f USING (run_id)),
has AS (SELECT DISTINCT run_id, family, param FROM ex),
pv AS (SELECT run_id, family, param, value, min(mean_loss) AS mn, stddev_samp(mean_loss) AS sd, count(mean_loss) AS n FROM ex GROUP BY ALL),
base AS (SELECT run_id, family, min(mean_loss) AS bmin, stddev_samp(mean_loss) AS bsd, count(*) AS bn FROM cvr GROUP BY ALL)
SELECT g.run_id, g.param, g.value, g.family, h.param IS NOT NULL AS has_param,
       CASE WHEN h.param IS NOT NULL THEN pv.mn ELSE b.bmin END AS min_loss,
       CASE WHEN h.param IS NOT NULL THEN CASE WHEN pv.n IS NOT NULL THEN 1.96 * coalesce(pv.sd, 0) / sqrt(greatest(1, pv.n)) END
            ELSE 1.96 * CASE WHEN b.bn <= 1 THEN 0 ELSE b.bsd END / sqrt(greatest(1, b.bn)) END AS half_width
FROM grid g
LEFT JOIN has h ON h.run_id = g.run_id AND h.family = g.family AND h.param = g.param
LEFT JOIN pv ON pv.run_id = g.run_id AND pv.family = g.family AND pv.param = g.param AND pv.value IS NOT DISTINCT FROM g.value
LEFT JOIN base b ON b.run_id = g.run_id AND b.family = g.family
