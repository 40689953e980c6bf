-- uses: published_statistics
SELECT indicator_id, survey_year, region_code, stat_type, n_valid, n_missing, headline_value
FROM published_statistics WHERE stat_type IN ('score100', 'school_count')
