-- uses: cleaning_steps
WITH waves AS (
    SELECT indicator_id, survey_year, is_filled, count(*) AS n, count(*) - count(raw_value) AS blank
    FROM cleaning_steps GROUP BY ALL
)
SELECT indicator_id, a.blank / a.n * 100 AS blank_pct_2021, b.blank / b.n * 100 AS blank_pct_2025,
    blank_pct_2025 - blank_pct_2021 AS shift, abs(b.blank * a.n - a.blank * b.n) * 10 >= a.n * b.n AS flagged,
    a.is_filled OR b.is_filled OR indicator_id IN (
        SELECT target FROM decision_rules
        WHERE kind IN ('cost', 'data_issue', 'base_align', 'conditional_base')
    ) AS has_rule
FROM waves a JOIN waves b USING (indicator_id)
WHERE a.survey_year = 2021 AND b.survey_year = 2025
