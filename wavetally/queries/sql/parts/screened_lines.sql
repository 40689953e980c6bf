-- uses: dim_indicator
SELECT u.* REPLACE (if(isnan(value), NULL, value) AS value, d.respondent AS respondent),
    CASE
        WHEN survey_year IS NULL OR coalesce(respondent_id, '') = '' OR coalesce(indicator_id, '') = ''
            THEN 'missing_key'
        WHEN survey_year NOT IN (2021, 2025, 2026) THEN 'unknown_wave'
        WHEN d.indicator_id IS NULL THEN 'unknown_indicator'
        WHEN stat_type <> 'excluded' AND NOT isnan(value)
            AND (value < 0 OR value > scale_max OR (stat_type = 'likert' AND value < scale_min))
            THEN 'out_of_range'
        ELSE 'accepted'
    END AS verdict
FROM (SELECT DISTINCT ON (line_id) * FROM micro_uploads) u LEFT JOIN dim_indicator d USING (indicator_id)
