-- uses: answers_long, cost_indicators
SELECT indicator_id, survey_year, count(*) FILTER (raw_value IS NULL) AS n_blank,
    count(*) FILTER (raw_value < 0) AS n_negative, count(*) FILTER (raw_value = 0) AS n_zero,
    count(*) FILTER (raw_value > 0) AS n_payers, avg(raw_value) FILTER (raw_value >= 0) AS mean_answered,
    avg(coalesce(raw_value, 0)) FILTER (coalesce(raw_value, 0) >= 0) AS mean_blank_as_zero,
    avg(raw_value) FILTER (raw_value > 0) AS payer_mean
FROM answers_long JOIN cost_indicators USING (indicator_id) GROUP BY ALL
