-- uses: uploaded_statistics
SELECT indicator_id, survey_year, region_code, n_valid, n_missing, mean, sd, headline_value
FROM uploaded_statistics
