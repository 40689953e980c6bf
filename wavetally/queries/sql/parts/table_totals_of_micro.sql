-- uses: delivery_build
SELECT table_name, count(figure.table_name) AS n_rows, fsum(abs(value)) AS total
FROM delivery_build LEFT JOIN (${figures_of_micro}) figure USING (table_name)
WHERE kind = 'fact' GROUP BY table_name
UNION ALL
SELECT concat_ws('_', 'micro', respondent, survey_year), count(*), fsum(abs(value))
FROM micro GROUP BY respondent, survey_year
UNION ALL
SELECT table_name, n_rows + (table_name = 'dim_wave' AND later_year = 2026
    AND NOT EXISTS (FROM code_lists WHERE list_name = 'wave' AND code = '2026'))::INT,
    if(table_name = 'dim_school', (SELECT fsum(enrollment) FROM dim_school), NULL)
FROM delivery_build, compared WHERE kind = 'dimension'
