-- uses: balanced_panel_change
WITH shares AS (
    SELECT topic_code, respondent, school_id, survey_year,
        (score - avg(score) OVER item) / count(*) OVER item
            / count(DISTINCT indicator_id) OVER (PARTITION BY topic_code, respondent, survey_year) AS pull
    FROM scored_answers WHERE school_id IS NOT NULL
    WINDOW item AS (PARTITION BY indicator_id, survey_year)
), schools AS (
    SELECT topic_code, respondent, school_id, sum(if(survey_year = 2025, pull, -pull)) AS u FROM shares
    GROUP BY ALL
)
SELECT topic_code, respondent, count(*) AS n_schools, all_delta AS delta,
    round(sqrt(n_schools / nullif(n_schools - 1, 0) * sum(u * u)), 6) AS standard_error,
    coalesce(standard_error > 0 AND abs(all_delta) > 1.96 * standard_error, false) AS significant
FROM schools JOIN balanced_panel_change USING (topic_code, respondent)
GROUP BY topic_code, respondent, all_delta
