WITH facts AS (${statistics_of_micro}), topics AS (${topics_of_facts}),
    earlier AS (SELECT topics.* FROM topics, compared WHERE survey_year = earlier_year),
    later AS (SELECT topics.* FROM topics, compared WHERE survey_year = later_year)
SELECT 'fact_indicator_wave' AS table_name, indicator_id AS subject, respondent, survey_year,
    region_code::DOUBLE AS part, n_valid AS n, headline_value AS value
FROM facts
UNION ALL
SELECT 'fact_indicator_wave_region', indicator_id, respondent, survey_year, region_code, n_valid, headline_value
FROM facts WHERE region_code <> 0
UNION ALL
SELECT 'fact_indicator_dist', indicator_id, respondent, survey_year, code, n_valid, pct
FROM (${distribution_of_micro}) JOIN dim_indicator USING (indicator_id)
UNION ALL
SELECT 'fact_topic_wave', topic_code, respondent, survey_year, 0, n_indicators, mean_scaled_100 FROM topics
UNION ALL
SELECT 'fact_headline', topic_code, respondent, curr_year, 0, abs_delta_rank, delta
FROM (${change_from_earlier_to_later})
