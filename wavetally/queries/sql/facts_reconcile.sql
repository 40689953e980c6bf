-- uses: published_statistics, merged_microdata
WITH micro AS (FROM merged_microdata), sides AS (
    SELECT 'published' AS side, indicator_id, survey_year, region_code, ${statistic_columns}
    FROM published_statistics
    UNION ALL
    SELECT 'merged', indicator_id, survey_year, region_code, ${statistic_columns}
    FROM (${statistics_of_micro})
), cells AS (
    SELECT indicator_id, survey_year, region_code, column_name,
        max(figure) FILTER (side = 'published') AS published_value,
        max(figure) FILTER (side = 'merged') AS merged_value
    FROM sides UNPIVOT INCLUDE NULLS (figure FOR column_name IN (${statistic_columns}))
    GROUP BY ALL HAVING count(*) = 2
)
SELECT indicator_id, survey_year, region_code, column_name,
    CASE
        WHEN (published_value IS NULL) <> (merged_value IS NULL) THEN 'null_differs'
        WHEN abs(published_value - merged_value) > 0.00011 THEN 'value_differs'
    END AS problem,
    published_value, merged_value
FROM cells WHERE problem IS NOT NULL
UNION ALL
SELECT indicator_id, survey_year, region_code, '*', 'only_' || min(side), NULL, NULL
FROM sides GROUP BY indicator_id, survey_year, region_code HAVING count(*) = 1
