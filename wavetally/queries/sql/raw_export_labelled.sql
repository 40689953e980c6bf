-- uses: raw_cells, labelled_codes
SELECT respondent, survey_year, source_var,
    coalesce(option_label, if(code = 0, '0', regexp_replace(written, '\.0$', '')), '') AS cell,
    count(*) AS n_rows
FROM (SELECT * RENAME (number AS code, cell AS written) FROM raw_cells
    WHERE is_cell AND column_type <> 'VARCHAR')
SEMI JOIN labelled_codes USING (respondent, survey_year, source_var)
LEFT JOIN labelled_codes chosen USING (respondent, survey_year, source_var, code)
GROUP BY ALL
