SELECT 'student' AS respondent, survey_year, stuid AS id, schid AS school_id FROM student_answers
UNION ALL SELECT 'parent', survey_year, stuid, schid FROM parent_answers
UNION ALL SELECT 'teacher', survey_year, tid, schid FROM teacher_answers
UNION ALL SELECT 'school', survey_year, schid, schid FROM school_answers
UNION ALL SELECT 'registry', survey_year, schid, schid FROM school_registry
