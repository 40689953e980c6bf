WITH cells AS (
    SELECT 'student' AS respondent, case_no, survey_year, stuid AS id, schid, source_var, answer
    FROM student_answers UNPIVOT INCLUDE NULLS (
        answer FOR source_var IN (COLUMNS(* EXCLUDE (case_no, survey_year, stuid, schid, remark))))
    UNION ALL
    SELECT 'parent', case_no, survey_year, stuid, schid, source_var, answer
    FROM parent_answers UNPIVOT INCLUDE NULLS (
        answer FOR source_var IN (COLUMNS(* EXCLUDE (case_no, survey_year, stuid, schid, remark))))
    UNION ALL
    SELECT 'teacher', case_no, survey_year, tid, schid, source_var, answer
    FROM teacher_answers UNPIVOT INCLUDE NULLS (
        answer FOR source_var IN (COLUMNS(* EXCLUDE (case_no, survey_year, tid, schid, remark))))
)
SELECT respondent, case_no, survey_year, id::VARCHAR AS respondent_id, schid AS school_id, source_var,
    if(isnan(answer), NULL, answer) AS raw_value
FROM cells
