-- uses: personal_cells, mapped_variables
SELECT respondent, case_no, survey_year, respondent_id, school_id, indicator_id, source_var, raw_value
FROM personal_cells JOIN mapped_variables USING (respondent, survey_year, source_var)
