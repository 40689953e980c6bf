-- uses: screened_lines
SELECT survey_year, respondent, respondent_id, school_id, indicator_id, value,
    nullif(missing_fix, '') AS missing_fix, if(region_code < 1, NULL, region_code) AS region_code,
    if(isnan(enrollment_denominator), NULL, enrollment_denominator) AS enrollment_denominator,
    line_id, exported_at
FROM screened_lines WHERE verdict = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY survey_year, indicator_id, respondent_id ORDER BY exported_at DESC, line_id DESC) = 1
