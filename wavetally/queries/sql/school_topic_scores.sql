-- uses: scored_answers
SELECT school_id, survey_year, respondent, topic_code, count(*)::INT AS n_indicators,
    sum(n)::BIGINT AS n_answers, avg(mean) AS score
FROM (
    SELECT school_id, survey_year, respondent, topic_code, indicator_id, count(*) AS n, avg(score) AS mean
    FROM scored_answers WHERE school_id IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
