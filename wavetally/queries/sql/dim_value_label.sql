-- uses: mapped_variables, labelled_codes
SELECT indicator_id, survey_year, code, nullif(option_label, '') AS label
FROM mapped_variables JOIN labelled_codes USING (respondent, survey_year, source_var)
WHERE indicator_id NOT IN (
    SELECT indicator_id FROM catalog_declared JOIN declared_indicators USING (indicator_id)
    WHERE kind = 'score')
