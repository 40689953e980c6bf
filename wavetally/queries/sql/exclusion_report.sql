-- uses: dim_indicator
WITH grades AS (
    SELECT indicator_id, nullif(link_grade, '') AS link_grade FROM linked_rows
    UNION ALL SELECT indicator_id, link_grade FROM catalog_declared
)
SELECT indicator_id, category_name, topic_name, respondent, indicator_name, link_grade, stat_type,
    d.data_issue, caution,
    CASE
        WHEN c.data_issue IS NOT NULL THEN 'data_issue'
        WHEN link_grade LIKE '③%' THEN 'measured_differently'
        WHEN link_grade LIKE '④%' THEN 'one_wave_only'
        ELSE 'other'
    END AS reason
FROM dim_indicator d JOIN grades USING (indicator_id) LEFT JOIN catalog_comparability c USING (indicator_id)
WHERE d.comparable = 'N'
