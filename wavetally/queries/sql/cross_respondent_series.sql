-- uses: dim_cross_respondent, fact_topic_wave
SELECT pair, topic, topic_code, respondent, survey_year, mean_scaled_100, mean_n_valid,
    (count(mean_scaled_100) OVER chart)::INT AS n_series,
    if(n_series > 1, round(max(mean_scaled_100) OVER chart - min(mean_scaled_100) OVER chart, 2), NULL)
        AS spread
FROM (SELECT DISTINCT pair, topic FROM dim_cross_respondent WHERE is_valid = 'Y')
JOIN fact_topic_wave ON topic_name = topic AND list_contains(string_split(pair, '-'), respondent)
WINDOW chart AS (PARTITION BY pair, topic, survey_year)
