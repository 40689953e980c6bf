-- uses: raw_columns
WITH texts AS (
    SELECT 'student' AS respondent, *
    FROM (SELECT survey_year AS wave, COLUMNS(*)::VARCHAR FROM student_answers)
    UNPIVOT INCLUDE NULLS (written FOR source_var IN (COLUMNS(* EXCLUDE wave)))
    UNION ALL SELECT 'parent', * FROM (SELECT survey_year AS wave, COLUMNS(*)::VARCHAR FROM parent_answers)
    UNPIVOT INCLUDE NULLS (written FOR source_var IN (COLUMNS(* EXCLUDE wave)))
    UNION ALL SELECT 'teacher', * FROM (SELECT survey_year AS wave, COLUMNS(*)::VARCHAR FROM teacher_answers)
    UNPIVOT INCLUDE NULLS (written FOR source_var IN (COLUMNS(* EXCLUDE wave)))
    UNION ALL SELECT 'school', * FROM (SELECT survey_year AS wave, COLUMNS(*)::VARCHAR FROM school_answers)
    UNPIVOT INCLUDE NULLS (written FOR source_var IN (COLUMNS(* EXCLUDE wave)))
    UNION ALL SELECT 'registry', * FROM (SELECT survey_year AS wave, COLUMNS(*)::VARCHAR FROM school_registry)
    UNPIVOT INCLUDE NULLS (written FOR source_var IN (COLUMNS(* EXCLUDE wave)))
)
SELECT c.respondent, survey_year, c.source_var, column_type, wave IS NOT NULL AS is_cell,
    if(column_type = 'DOUBLE' AND isnan(try_cast(written AS DOUBLE)), NULL, written) AS cell,
    if(column_type <> 'VARCHAR' OR regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?'), try_cast(cell AS DOUBLE),
        NULL)
        AS number
FROM codebook c JOIN raw_columns USING (respondent, source_var)
LEFT JOIN texts t ON t.respondent = c.respondent AND t.source_var = c.source_var AND wave = survey_year
