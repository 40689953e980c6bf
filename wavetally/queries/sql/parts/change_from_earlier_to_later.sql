SELECT *, round_even(delta / nullif(prev_value, 0) * 100 * 100, 0) / 100 AS delta_pct,
    CASE WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS direction,
    rank() OVER (ORDER BY abs(delta) DESC)::INT AS abs_delta_rank
FROM (
    SELECT later.*, earlier.mean_scaled_100 AS prev_value, later.mean_scaled_100 AS curr_value,
        earlier.survey_year AS prev_year, later.survey_year AS curr_year,
        round_even((curr_value - prev_value) * 100, 0) / 100 AS delta
    FROM earlier JOIN later USING (topic_code, respondent)
    WHERE delta IS NOT NULL AND 'N' NOT IN (earlier.comparable, later.comparable)
)
