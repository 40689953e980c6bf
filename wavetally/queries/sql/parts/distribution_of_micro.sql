-- uses: dim_indicator
SELECT indicator_id, survey_year, value AS code, count(*) AS n_valid,
    round_even(count(*) / sum(count(*)) OVER (PARTITION BY indicator_id, survey_year) * 100 * 100, 0) / 100
        AS pct
FROM micro JOIN dim_indicator USING (indicator_id)
WHERE value IS NOT NULL AND stat_type IN ('likert', 'binary')
GROUP BY indicator_id, survey_year, value
