-- uses: published_statistics
SELECT indicator_id, survey_year, region_code, n_valid, n_missing, mean, sd, p25, median, p75
FROM published_statistics
