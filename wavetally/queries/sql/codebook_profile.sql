-- uses: raw_cells, codebook_read
WITH options AS (
    SELECT respondent, survey_year, source_var, variable_label, nullif(count(code), 0)::INT AS n_options,
        string_agg(regexp_replace(code::VARCHAR, '\.0$', '') || ')' || option_label, ' / ' ORDER BY code)
            AS option_list
    FROM codebook_read GROUP BY ALL
)
SELECT respondent, survey_year, source_var, variable_label,
    CASE WHEN n_options > 0 THEN 'categorical' WHEN count(number) > 0 THEN 'continuous' ELSE 'text' END
        AS kind,
    n_options, option_list, count(cell) AS n_valid, count(*) FILTER (is_cell) - count(cell) AS n_missing,
    min(number) AS min_value, max(number) AS max_value,
    printf('%.3f', fsum(number) / count(number))::DOUBLE AS mean
FROM raw_cells JOIN options USING (respondent, survey_year, source_var)
GROUP BY respondent, survey_year, source_var, variable_label, n_options, option_list
