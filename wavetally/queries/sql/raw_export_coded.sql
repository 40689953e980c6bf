-- uses: raw_cells
SELECT respondent, survey_year, source_var,
    CASE
        WHEN column_type = 'VARCHAR' THEN 'text'
        WHEN column_type <> 'DOUBLE' THEN 'integer'
        WHEN bool_and(number = floor(number) AND number >= -(2 ** 63) AND number < 2 ** 63) THEN 'integer'
        ELSE 'real'
    END AS written_as,
    count(nullif(cell, '')) AS n_filled, count(*) FILTER (is_cell) - n_filled AS n_blank,
    sum(number) FILTER (column_type <> 'VARCHAR') AS total,
    (sum(length(nullif(cell, ''))) FILTER (column_type = 'VARCHAR'))::BIGINT AS n_chars
FROM raw_cells GROUP BY respondent, survey_year, source_var, column_type
