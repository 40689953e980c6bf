-- uses: battery_answers
SELECT indicator_id, survey_year, topic_code, respondent, n_items::INT AS n_items,
    count(*) FILTER (is_complete) AS n_forms,
    if(least(var_pop(value) FILTER (is_complete), var_pop(rest) FILTER (is_complete)) > 1e-18,
        corr(value, rest) FILTER (is_complete), NULL) AS item_rest_r,
    CASE
        WHEN item_rest_r < -0.1 THEN 'reverse'
        WHEN item_rest_r <= 0.1 THEN 'misfit'
        WHEN item_rest_r > 0.1 THEN 'fits'
    END AS verdict
FROM battery_answers GROUP BY indicator_id, survey_year, topic_code, respondent, n_items
