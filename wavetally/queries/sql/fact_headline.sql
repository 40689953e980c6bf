-- uses: fact_topic_wave
WITH earlier AS (FROM fact_topic_wave WHERE survey_year = 2021),
    later AS (FROM fact_topic_wave WHERE survey_year = 2025)
SELECT survey_name, school_level, category_code, category_name, topic_code, topic_name, respondent,
    prev_value, curr_value, prev_year, curr_year, delta, delta_pct, 'candidate' AS selection_status, caution,
    direction, abs_delta_rank
FROM (${change_from_earlier_to_later})
