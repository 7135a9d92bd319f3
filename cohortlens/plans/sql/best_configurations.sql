-- Lowest mean fold loss per run and family, smallest index on ties.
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
)
SELECT run_id, family, arg_min(param_set_index, (mean_loss, param_set_index)) AS param_set_index,
       arg_min(params, (mean_loss, param_set_index)) AS params, min(mean_loss) AS best_cv_loss
FROM cvr WHERE mean_loss IS NOT NULL GROUP BY run_id, family
