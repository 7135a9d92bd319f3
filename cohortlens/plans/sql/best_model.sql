-- Winning line per uploaded comparison with the number of models compared.
WITH n AS (
  SELECT upload_id, run_id, uploaded_at, upper(trim(model)) AS model,
         CASE WHEN regexp_full_match(trim(auc_roc), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(auc_roc) AS DOUBLE)) THEN TRY_CAST(trim(auc_roc) AS DOUBLE) END AS auc_roc,
         CASE WHEN regexp_full_match(trim(accuracy), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(accuracy) AS DOUBLE)) THEN TRY_CAST(trim(accuracy) AS DOUBLE) END AS accuracy,
         CASE WHEN regexp_full_match(trim(precision), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(precision) AS DOUBLE)) THEN TRY_CAST(trim(precision) AS DOUBLE) END AS precision,
         CASE WHEN regexp_full_match(trim(recall), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(recall) AS DOUBLE)) THEN TRY_CAST(trim(recall) AS DOUBLE) END AS recall,
         CASE WHEN regexp_full_match(trim(log_loss), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(log_loss) AS DOUBLE)) THEN TRY_CAST(trim(log_loss) AS DOUBLE) END AS log_loss,
         CASE WHEN regexp_full_match(trim(best_cv_logloss), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(best_cv_logloss) AS DOUBLE)) THEN TRY_CAST(trim(best_cv_logloss) AS DOUBLE) END AS best_cv_logloss,
         best_params
  FROM comparison_uploads
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, uploaded_at ORDER BY log_loss ASC NULLS LAST, auc_roc DESC NULLS LAST, model, upload_id) AS INTEGER) AS rank
  FROM n
)
SELECT r.run_id, r.uploaded_at, r.model, r.auc_roc, r.accuracy, r.precision, r.recall, r.log_loss, r.best_cv_logloss, CAST(c.k AS BIGINT) AS n_models
FROM r JOIN (SELECT run_id, uploaded_at, count(*) AS k FROM r GROUP BY ALL) c USING (run_id, uploaded_at)
WHERE r.rank = 1
