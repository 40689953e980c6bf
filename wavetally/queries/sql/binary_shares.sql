-- uses: published_statistics
SELECT indicator_id, survey_year, region_code, n_valid, n_positive, positive_pct
FROM published_statistics WHERE stat_type = 'binary'
