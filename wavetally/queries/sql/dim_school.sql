-- uses: school_attributes, micro_publish
WITH answered AS (SELECT survey_year, school_id, list(DISTINCT respondent) AS who FROM micro_publish
    GROUP BY ALL)
SELECT survey_year, school_id, region_code, found_code, coed_code,
    (SELECT label FROM code_lists WHERE list_name = 'region' AND code = region_code::VARCHAR) AS region_name,
    (SELECT label FROM code_lists WHERE list_name = 'foundation' AND code = found_code::VARCHAR)
        AS found_name,
    (SELECT label FROM code_lists WHERE list_name = 'coed' AND code = coed_code::VARCHAR) AS coed_name,
    if('student' IN who, 'Y', 'N') AS has_student, if('parent' IN who, 'Y', 'N') AS has_parent,
    if('teacher' IN who, 'Y', 'N') AS has_teacher, if('school' IN who, 'Y', 'N') AS has_school, enrollment
FROM school_attributes LEFT JOIN answered USING (survey_year, school_id)
