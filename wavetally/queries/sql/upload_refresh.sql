-- uses: uploaded_statistics
SELECT indicator_id, survey_year, region_code, ${statistic_columns} FROM uploaded_statistics
