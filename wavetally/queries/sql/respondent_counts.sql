-- uses: micro_publish
SELECT respondent, survey_year, count(DISTINCT respondent_id) AS n_respondents,
    count(DISTINCT school_id) AS n_schools, count(*) AS n_rows
FROM micro_publish GROUP BY ALL
