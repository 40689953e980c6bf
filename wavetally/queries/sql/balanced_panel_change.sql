-- uses: school_panel_change
WITH items AS (
    SELECT topic_code, respondent, survey_year, indicator_id, avg(score) AS overall,
        avg(score) FILTER (delta IS NOT NULL) AS panel
    FROM scored_answers LEFT JOIN school_panel_change USING (school_id, respondent, topic_code)
    WHERE school_id IS NOT NULL GROUP BY ALL
), waves AS (
    SELECT topic_code, respondent, survey_year, avg(overall) AS overall, avg(panel) AS panel FROM items
    GROUP BY ALL
)
SELECT topic_code, respondent, n_panel_schools, round(a.panel, 6) AS panel_prev,
    round(b.panel, 6) AS panel_curr,
    round(b.panel - a.panel, 6) AS panel_delta, round(b.overall - a.overall, 6) AS all_delta,
    round(b.overall - a.overall - (b.panel - a.panel), 6) AS mix_effect
FROM (SELECT topic_code, respondent, count(*) AS n_panel_schools FROM school_panel_change GROUP BY ALL)
JOIN waves a USING (topic_code, respondent) JOIN waves b USING (topic_code, respondent)
WHERE a.survey_year = 2021 AND b.survey_year = 2025
