SELECT respondent, case_no, survey_year, nfc_normalize(typed) AS remark, remark <> typed AS changed,
    length(remark)::INT AS n_chars
FROM (
    SELECT 'student' AS respondent, case_no, survey_year, remark AS typed FROM student_answers
    UNION ALL SELECT 'parent', case_no, survey_year, remark FROM parent_answers
    UNION ALL SELECT 'teacher', case_no, survey_year, remark FROM teacher_answers
)
WHERE typed IS NOT NULL
