-- uses: cleaning_steps
SELECT respondent, case_no, survey_year, respondent_id, school_id, indicator_id, value, missing_fix
FROM cleaning_steps
