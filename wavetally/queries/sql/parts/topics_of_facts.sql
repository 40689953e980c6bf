SELECT topic_code, respondent, survey_year, min(indicator_id) AS indicator_id, count(*) AS n_indicators,
    round_even(sum(round(construct_scaled_100 * 100)) / count(construct_scaled_100), 0) / 100
        AS mean_scaled_100,
    round_even(sum(n_valid) / count(*), 0) AS mean_n_valid,
    arg_max(comparable, list_position(['Y', 'conditional', 'N'], comparable)) AS comparable
FROM facts WHERE region_code = 0 AND include_topic_mean = 'Y'
GROUP BY topic_code, respondent, survey_year
