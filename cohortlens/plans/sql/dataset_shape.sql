-- Rows and feature counts of the panel view.
SELECT CAST(count(*) AS BIGINT) AS n_samples,
       CAST(26 AS BIGINT) AS n_features,
       CAST(22 AS BIGINT) AS n_numeric,
       CAST(4 AS BIGINT) AS n_other
FROM panels
