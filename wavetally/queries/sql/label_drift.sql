-- uses: dim_value_label, answers_long
WITH given AS (
    SELECT indicator_id, raw_value AS code,
        count(*) FILTER (survey_year = 2021) AS n_old, count(*) FILTER (survey_year = 2025) AS n_new
    FROM answers_long GROUP BY ALL
)
SELECT indicator_id, code,
    CASE
        WHEN a.survey_year IS NULL THEN 'added'
        WHEN b.survey_year IS NULL THEN 'removed'
        WHEN a.label IS DISTINCT FROM b.label THEN 'reworded'
    END AS change,
    a.label AS label_2021, b.label AS label_2025, coalesce(n_old, 0) AS n_2021, coalesce(n_new, 0) AS n_2025
FROM (FROM dim_value_label WHERE survey_year = 2021) a
FULL JOIN (FROM dim_value_label WHERE survey_year = 2025) b USING (indicator_id, code)
JOIN dim_indicator USING (indicator_id)
LEFT JOIN given USING (indicator_id, code)
WHERE change IS NOT NULL AND respondent IN ('student', 'parent', 'teacher')
    AND var_w1 IS NOT NULL AND var_w2 IS NOT NULL
