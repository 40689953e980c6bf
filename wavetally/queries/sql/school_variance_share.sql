-- uses: respondent_topic_scores
WITH centred AS (
    SELECT *, avg(score) OVER (PARTITION BY topic_code, respondent, survey_year) AS grand_mean,
        avg(score) OVER school AS school_mean, count(*) OVER school AS school_size
    FROM respondent_topic_scores WHERE school_id IS NOT NULL
    WINDOW school AS (PARTITION BY topic_code, respondent, survey_year, school_id)
), squares AS (
    SELECT topic_code, respondent, survey_year, count(*) AS n_forms, count(DISTINCT school_id) AS n_schools,
        sum((score - school_mean) ** 2) / nullif(n_forms - n_schools, 0) AS inside,
        sum((school_mean - grand_mean) ** 2) / nullif(n_schools - 1, 0) AS across,
        avg(school_size) AS size, max(score) - min(score) > 1e-9 AS varies
    FROM centred GROUP BY topic_code, respondent, survey_year
)
SELECT topic_code, respondent, survey_year, n_forms, n_schools,
    if(varies, (across - inside) / (across + ((n_forms - size) / (n_schools - 1) - 1) * inside), NULL) AS icc,
    1 + (size - 1) * icc AS design_effect
FROM squares
