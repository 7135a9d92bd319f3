-- Fitted coefficients and importances ranked by magnitude within each model.
SELECT run_id, family, term, value, CAST(row_number() OVER (PARTITION BY run_id, family ORDER BY abs(value) DESC, term) AS INTEGER) AS position
FROM fitted_terms WHERE kind IN ('coefficient', 'importance')
