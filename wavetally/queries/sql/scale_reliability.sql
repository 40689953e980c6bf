-- uses: scored_answers
WITH scales AS (
    SELECT topic_code, respondent, survey_year, count(DISTINCT indicator_id) AS k
    FROM scored_answers GROUP BY ALL HAVING k >= 2
), complete AS (
    SELECT *, sum(score) OVER form AS total
    FROM scored_answers JOIN scales USING (topic_code, respondent, survey_year)
    WINDOW form AS (PARTITION BY topic_code, respondent, case_no)
    QUALIFY count(*) OVER form = k
), items AS (
    SELECT topic_code, respondent, survey_year, indicator_id, count(*) AS n,
        var_samp(score) AS own, var_samp(total) AS whole
    FROM complete GROUP BY ALL
)
SELECT topic_code, respondent, survey_year, k::INT AS n_items, coalesce(max(n), 0) AS n_forms,
    if(max(whole) > 1e-18, k / (k - 1) * (1 - sum(own) / max(whole)), NULL) AS alpha
FROM scales LEFT JOIN items USING (topic_code, respondent, survey_year)
GROUP BY topic_code, respondent, survey_year, k
