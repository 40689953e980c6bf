-- uses: school_topic_scores, fact_headline
SELECT school_id, respondent, topic_code, a.score AS prev_score, b.score AS curr_score,
    a.n_answers AS prev_answers, b.n_answers AS curr_answers, round(b.score - a.score, 6) AS delta,
    round(b.score - a.score - avg(b.score - a.score) OVER (PARTITION BY topic_code, respondent), 6)
        AS delta_vs_average
FROM school_topic_scores a JOIN school_topic_scores b USING (school_id, respondent, topic_code)
SEMI JOIN fact_headline USING (topic_code, respondent)
WHERE a.survey_year = 2021 AND b.survey_year = 2025
