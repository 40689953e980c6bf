-- uses: mapped_variables
WITH cells AS (
    SELECT survey_year, schid AS school_id, source_var, count(*) AS n_forms,
        list(DISTINCT answer) FILTER (isfinite(answer) AND answer >= 0 AND answer = floor(answer)) AS valid
    FROM school_answers
    UNPIVOT INCLUDE NULLS (answer FOR source_var IN (COLUMNS(* EXCLUDE (case_no, survey_year, schid))))
    GROUP BY ALL
)
SELECT survey_year, school_id, indicator_id, if(len(valid) = 1, valid[1], NULL) AS value,
    CASE WHEN len(valid) > 1 THEN 'duplicate_conflict' WHEN n_forms > 1 THEN 'duplicate_merged' END
        AS missing_fix,
    n_forms
FROM cells JOIN mapped_variables USING (survey_year, source_var)
WHERE respondent = 'school'
