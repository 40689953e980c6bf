-- uses: published_statistics, dim_value_label
WITH micro AS (FROM micro_publish)
SELECT survey_name, school_level, indicator_id, category_code, category_name, topic_code, topic_name,
    respondent, indicator_name, survey_year, wave_name, code, shares.n_valid, pct, label AS option_label
FROM (${distribution_of_micro}) shares
JOIN (FROM published_statistics WHERE region_code = 0) USING (indicator_id, survey_year)
LEFT JOIN dim_value_label USING (indicator_id, survey_year, code)
