WITH students AS (
    SELECT survey_year, stuid, count(*) AS n, max(case_no) AS last, arg_max_null(schid, case_no) AS school
    FROM student_answers WHERE stuid IS NOT NULL GROUP BY ALL
), parents AS (
    SELECT survey_year, stuid, count(*) AS n, max(case_no) AS last, arg_max_null(schid, case_no) AS school
    FROM parent_answers WHERE stuid IS NOT NULL GROUP BY ALL
)
SELECT survey_year, stuid,
    CASE WHEN p.n IS NULL THEN 'student_only' WHEN s.n IS NULL THEN 'parent_only' ELSE 'both' END AS status,
    coalesce(s.n, 0) AS n_student_forms, coalesce(p.n, 0) AS n_parent_forms,
    s.last AS student_case_no, p.last AS parent_case_no, s.school = p.school AS same_school
FROM students s FULL JOIN parents p USING (survey_year, stuid)
