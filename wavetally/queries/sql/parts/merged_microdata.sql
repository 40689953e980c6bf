-- uses: micro_publish, upload_current_answers
SELECT *, 'kept' AS outcome
FROM micro_publish ANTI JOIN upload_current_answers USING (survey_year, indicator_id, respondent_id)
UNION ALL BY NAME
SELECT *, 'updated' AS outcome
FROM upload_current_answers SEMI JOIN micro_publish USING (survey_year, indicator_id, respondent_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome
FROM upload_current_answers ANTI JOIN micro_publish USING (survey_year, indicator_id, respondent_id)
