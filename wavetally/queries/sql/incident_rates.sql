-- uses: published_statistics
SELECT indicator_id, survey_year, region_code, n_valid, n_rate_schools, incident_total, enrollment_total, rate
FROM published_statistics WHERE stat_type = 'school_rate' AND respondent = 'school'
