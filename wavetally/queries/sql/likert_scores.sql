-- uses: published_statistics
SELECT indicator_id, survey_year, region_code, n_valid, scaled_100, construct_scaled_100, top2_pct
FROM published_statistics WHERE stat_type = 'likert'
