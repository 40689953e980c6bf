-- uses: scored_answers
SELECT respondent, case_no, survey_year, respondent_id, school_id, topic_code,
    count(*)::INT AS n_items, avg(score) AS score
FROM scored_answers GROUP BY ALL
