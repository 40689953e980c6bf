-- uses: micro_publish
WITH micro AS (FROM micro_publish)
SELECT *,
    (SELECT label FROM code_lists WHERE list_name = 'survey' AND code = 'survey_name') AS survey_name,
    (SELECT label FROM code_lists WHERE list_name = 'survey' AND code = 'school_level') AS school_level,
    (SELECT label FROM code_lists WHERE list_name = 'wave' AND code = survey_year::VARCHAR) AS wave_name
FROM (${statistics_of_micro})
