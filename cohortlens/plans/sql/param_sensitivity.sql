-- Mean cross-validation loss per logged hyperparameter value, with spread and half-width.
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
)
SELECT run_id, family, param, value, max(TRY_CAST(value AS DOUBLE)) AS value_num, avg(mean_loss) AS mean_loss,
       stddev_samp(mean_loss) AS sd_loss, CAST(count(mean_loss) AS BIGINT) AS n,
       1.96 * coalesce(stddev_samp(mean_loss), 0) / sqrt(greatest(1, count(mean_loss))) AS half_width
FROM ex GROUP BY run_id, family, param, value
