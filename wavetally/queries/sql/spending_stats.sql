-- uses: published_statistics
SELECT indicator_id, survey_year, region_code, n_valid, n_missing, n_payers, payer_pct, payer_mean,
    payer_median, trimmed_mean
FROM published_statistics WHERE stat_type = 'continuous'
