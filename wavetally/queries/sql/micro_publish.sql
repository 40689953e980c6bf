-- uses: answers_cleaned, school_duplicates_collapse, school_attributes
WITH cells AS (
    FROM answers_cleaned
    UNION ALL BY NAME
    SELECT *, 'school' AS respondent, school_id::VARCHAR AS respondent_id FROM school_duplicates_collapse
)
SELECT survey_year, cells.respondent, respondent_id, school_id, indicator_id, value, missing_fix, region_code,
    if(stat_type = 'school_rate', enrollment, NULL) AS enrollment_denominator
FROM cells JOIN dim_indicator USING (indicator_id) LEFT JOIN school_attributes USING (survey_year, school_id)
