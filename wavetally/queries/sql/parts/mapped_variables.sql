-- uses: dim_indicator
SELECT *, 2021 AS survey_year, var_w1 AS source_var FROM dim_indicator WHERE var_w1 IS NOT NULL
UNION ALL
SELECT *, 2025, var_w2 FROM dim_indicator WHERE var_w2 IS NOT NULL
