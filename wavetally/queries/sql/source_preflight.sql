-- uses: raw_ids, raw_columns, mapped_variables
WITH files AS (
    SELECT respondent, unnest([2021, 2025]) AS survey_year FROM (SELECT DISTINCT respondent FROM raw_columns)
), findings AS (
    SELECT respondent, survey_year, 'row' AS what FROM raw_ids
    UNION ALL SELECT respondent, survey_year, 'variable' FROM codebook
    UNION ALL SELECT respondent, survey_year, 'no id' FROM raw_ids WHERE id IS NULL
    UNION ALL
    SELECT respondent, survey_year, if(column_type = 'DOUBLE', 'present', 'absent')
    FROM (SELECT DISTINCT respondent, survey_year, source_var FROM mapped_variables)
    LEFT JOIN raw_columns USING (respondent, source_var)
    UNION ALL
    SELECT respondent, survey_year, 'repeat' FROM raw_ids GROUP BY respondent, survey_year, id
    HAVING count(id) > 1
    UNION ALL
    SELECT respondent, r.survey_year, 'unregistered'
    FROM raw_ids r ANTI JOIN school_registry s ON s.schid = school_id AND s.survey_year = r.survey_year
)
SELECT respondent, survey_year, count(*) FILTER (what = 'row') AS n_rows,
    count(*) FILTER (what = 'variable') AS n_variables,
    count(*) FILTER (what IN ('present', 'absent')) AS n_mapped,
    count(*) FILTER (what = 'absent') AS n_mapped_absent, count(*) FILTER (what = 'no id') AS n_null_ids,
    count(*) FILTER (what = 'repeat') AS n_repeated_ids,
    count(*) FILTER (what = 'unregistered') AS n_unregistered
FROM files LEFT JOIN findings USING (respondent, survey_year) GROUP BY ALL
