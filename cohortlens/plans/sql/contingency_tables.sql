-- Category by class counts per non-numeric panel feature.
SELECT 'sex' AS feature, CAST(sex AS VARCHAR) AS category, CAST(count_if(diagnosed_pa = 0) AS BIGINT) AS n0, CAST(count_if(diagnosed_pa = 1) AS BIGINT) AS n1 FROM panels WHERE sex IS NOT NULL AND diagnosed_pa IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ppi_flag' AS feature, CAST(ppi_flag AS VARCHAR) AS category, CAST(count_if(diagnosed_pa = 0) AS BIGINT) AS n0, CAST(count_if(diagnosed_pa = 1) AS BIGINT) AS n1 FROM panels WHERE ppi_flag IS NOT NULL AND diagnosed_pa IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'tube_type' AS feature, CAST(tube_type AS VARCHAR) AS category, CAST(count_if(diagnosed_pa = 0) AS BIGINT) AS n0, CAST(count_if(diagnosed_pa = 1) AS BIGINT) AS n1 FROM panels WHERE tube_type IS NOT NULL AND diagnosed_pa IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'fasting' AS feature, CAST(fasting AS VARCHAR) AS category, CAST(count_if(diagnosed_pa = 0) AS BIGINT) AS n0, CAST(count_if(diagnosed_pa = 1) AS BIGINT) AS n1 FROM panels WHERE fasting IS NOT NULL AND diagnosed_pa IS NOT NULL GROUP BY 2
