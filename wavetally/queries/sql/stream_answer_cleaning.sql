-- uses: micro_publish
SELECT indicator_id, survey_year, region_code, count(*) AS n_rows, count(value) AS n_valid,
    count(missing_fix) AS n_tagged, sum(value) AS value_sum
FROM micro_publish WHERE respondent <> 'school' GROUP BY ALL
