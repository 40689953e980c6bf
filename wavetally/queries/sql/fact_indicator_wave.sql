-- uses: published_statistics
SELECT survey_name, school_level, survey_year, wave_name, region_code,
    if(region_code = 0, 'all', coalesce(label, 'unknown')) AS region_name,
    category_code, category_name, topic_code, topic_name, respondent, indicator_id, indicator_name, stat_type,
    comparable, headline_value, headline_value_type, n_valid, n_missing, mean, sd, median, p25, p75,
    scaled_100,
    construct_scaled_100, top2_pct, positive_pct, trimmed_mean, n_payers, payer_pct, payer_mean, payer_median,
    display_scope, incident_total, enrollment_total, n_rate_schools
FROM published_statistics LEFT JOIN code_lists ON list_name = 'region' AND code = region_code::VARCHAR
