SELECT 'student' AS respondent, column_name AS source_var, column_type FROM (DESCRIBE student_answers)
UNION ALL SELECT 'parent', column_name, column_type FROM (DESCRIBE parent_answers)
UNION ALL SELECT 'teacher', column_name, column_type FROM (DESCRIBE teacher_answers)
UNION ALL SELECT 'school', column_name, column_type FROM (DESCRIBE school_answers)
UNION ALL SELECT 'registry', column_name, column_type FROM (DESCRIBE school_registry)
