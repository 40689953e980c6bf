-- uses: answers_cleaned
SELECT topic_code, respondent, survey_year, indicator_id, reverse_item, case_no, value,
    count(DISTINCT indicator_id) OVER (PARTITION BY topic_code, respondent, survey_year) AS n_items,
    count(*) OVER form = n_items AS is_complete, sum(value) OVER form - value AS rest
FROM answers_cleaned JOIN dim_indicator USING (indicator_id, respondent)
WHERE value IS NOT NULL AND stat_type = 'likert' AND display_scope <> 'hidden'
WINDOW form AS (PARTITION BY topic_code, respondent, case_no)
QUALIFY n_items >= 2
