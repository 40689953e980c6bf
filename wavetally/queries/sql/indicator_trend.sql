-- uses: published_statistics
WITH shown AS (FROM published_statistics WHERE region_code = 0 AND display_scope <> 'hidden')
SELECT indicator_id, survey_year, display_scope, comparable, headline_value, headline_value_type, n_valid,
    if(survey_year = 2025 AND display_scope = 'series', printf('%.4f', headline_value - earlier)::DOUBLE,
        NULL)
        AS change
FROM shown
LEFT JOIN (SELECT indicator_id, headline_value AS earlier FROM shown WHERE survey_year = 2021)
    USING (indicator_id)
