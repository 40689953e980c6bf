-- uses: incident_rates
SELECT *, (
    SELECT count(*) FROM micro_publish m
    WHERE m.indicator_id = r.indicator_id AND m.survey_year = r.survey_year
        AND missing_fix = 'duplicate_conflict' AND r.region_code IN (0, m.region_code)
) AS n_conflicts
FROM incident_rates r
