-- uses: fact_indicator_wave, fact_indicator_dist, fact_headline, code_dimensions, dim_topic, dim_school
-- uses: dim_cross_respondent
SELECT 'dim_indicator' AS table_name, 'dimension' AS kind, count(*) AS n_rows, 26 AS n_columns
FROM dim_indicator
UNION ALL SELECT 'dim_topic', 'dimension', count(*), 5 FROM dim_topic
UNION ALL SELECT 'dim_value_label', 'dimension', count(*), 4 FROM dim_value_label
UNION ALL SELECT 'dim_cross_respondent', 'dimension', count(*), 6 FROM dim_cross_respondent
UNION ALL SELECT 'dim_school', 'dimension', count(*), 13 FROM dim_school
UNION ALL SELECT 'dim_category', 'dimension', count(*), 4 FROM code_dimensions
WHERE table_name = 'dim_category'
UNION ALL SELECT 'dim_wave', 'dimension', count(*), 6 FROM code_dimensions WHERE table_name = 'dim_wave'
UNION ALL SELECT 'dim_region', 'dimension', count(*), 2 FROM code_dimensions WHERE table_name = 'dim_region'
UNION ALL SELECT 'fact_indicator_wave', 'fact', count(*), 37 FROM fact_indicator_wave
UNION ALL SELECT 'fact_indicator_wave_region', 'fact', count(*), 37 FROM fact_indicator_wave
WHERE region_code > 0
UNION ALL SELECT 'fact_indicator_dist', 'fact', count(*), 15 FROM fact_indicator_dist
UNION ALL SELECT 'fact_topic_wave', 'fact', count(*), 14 FROM fact_topic_wave
UNION ALL SELECT 'fact_headline', 'fact', count(*), 17 FROM fact_headline
UNION ALL
SELECT concat_ws('_', 'micro', respondent, survey_year), 'micro', count(*), 9
FROM micro_publish GROUP BY respondent, survey_year
