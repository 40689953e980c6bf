-- uses: micro_publish
SELECT 'micro' AS dataset, indicator_id, survey_year, respondent_id, count(*) AS n_rows,
    count(DISTINCT value) AS n_values
FROM micro_publish GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'registry', NULL, survey_year, schid::VARCHAR, count(*), NULL
FROM school_registry GROUP BY survey_year, schid HAVING count(*) > 1
UNION ALL
SELECT 'catalog', indicator_id, NULL, NULL, count(*), NULL
FROM (
    SELECT indicator_id FROM link_sheet_read JOIN taxonomy USING (respondent, area, question_name)
    UNION ALL SELECT indicator_id FROM declared_indicators
)
GROUP BY indicator_id HAVING count(*) > 1
