-- uses: fact_indicator_dist
WITH twice AS (
    SELECT indicator_id FROM fact_indicator_dist JOIN dim_indicator USING (indicator_id)
    WHERE display_scope = 'series' GROUP BY ALL HAVING count(DISTINCT survey_year) = 2
), shares AS (
    SELECT indicator_id, code, sum(if(survey_year = 2021, pct, 0)) AS pct_2021,
        sum(if(survey_year = 2025, pct, 0)) AS pct_2025, round(pct_2025 - pct_2021, 2) AS shift
    FROM fact_indicator_dist JOIN twice USING (indicator_id) GROUP BY indicator_id, code
), wording AS (
    SELECT indicator_id, code, arg_max(label, survey_year) AS option_label FROM dim_value_label GROUP BY ALL
)
SELECT indicator_id, code, option_label, pct_2021, pct_2025, shift,
    sum(abs(shift)) OVER (PARTITION BY indicator_id) / 2 AS total_shift
FROM shares LEFT JOIN wording USING (indicator_id, code)
