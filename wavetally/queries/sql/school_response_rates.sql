-- uses: school_attributes, raw_ids
SELECT survey_year, school_id, enrollment,
    count(DISTINCT id) FILTER (respondent = 'student') AS n_students,
    count(DISTINCT id) FILTER (respondent = 'parent') AS n_parents,
    count(DISTINCT id) FILTER (respondent = 'teacher') AS n_teachers,
    n_students / enrollment * 100 AS student_pct, n_parents / nullif(n_students, 0) * 100 AS parent_pct
FROM school_attributes LEFT JOIN raw_ids USING (survey_year, school_id)
GROUP BY survey_year, school_id, enrollment
