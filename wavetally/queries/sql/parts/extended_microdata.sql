-- uses: micro_publish, upload_current_answers
FROM micro_publish
UNION ALL BY NAME
SELECT * EXCLUDE line_id FROM upload_current_answers WHERE survey_year = 2026
