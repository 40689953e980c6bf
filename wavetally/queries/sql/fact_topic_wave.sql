-- uses: published_statistics
WITH facts AS (FROM published_statistics WHERE region_code = 0), notes AS (
    SELECT target AS topic_code, respondent, nullif(arg_max_null(note, rule_no), '') AS note
    FROM decision_rules WHERE kind = 'topic_note' GROUP BY ALL
)
SELECT survey_name, school_level, category_code, category_name, topic_code, topic_name, respondent,
    survey_year, wave_name, n_indicators, mean_scaled_100, mean_n_valid, topics.comparable, note AS caution
FROM (${topics_of_facts}) topics
JOIN facts USING (indicator_id, topic_code, respondent, survey_year)
LEFT JOIN notes USING (topic_code, respondent)
