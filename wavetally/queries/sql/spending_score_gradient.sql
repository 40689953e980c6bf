-- uses: student_parent_link, answers_cleaned, cost_indicators
WITH outlays AS (
    SELECT case_no AS parent_case_no, fsum(value) AS total
    FROM answers_cleaned JOIN cost_indicators USING (indicator_id) WHERE respondent = 'parent' GROUP BY ALL
), families AS (
    SELECT survey_year, student_case_no AS case_no, printf('%.2f', coalesce(total, 0))::DOUBLE AS outlay
    FROM student_parent_link LEFT JOIN outlays USING (parent_case_no) WHERE status = 'both'
), banded AS (
    SELECT *, if(outlay = 0, 0, 1 + 4 * (rank() OVER (peers ORDER BY outlay) - 1) // count(*) OVER peers)
        AS band
    FROM families WINDOW peers AS (PARTITION BY survey_year, outlay = 0)
), results AS (
    SELECT survey_year, indicator_id, case_no, value
    FROM answers_cleaned JOIN dim_indicator USING (indicator_id, respondent)
    WHERE respondent = 'student' AND stat_type = 'score100'
)
SELECT survey_year, band::INT AS band, indicator_id, count(*) AS n_families, avg(outlay) AS mean_outlay,
    count(value) AS n_scored, avg(value) AS mean_score
FROM banded JOIN (SELECT DISTINCT survey_year, indicator_id FROM results) USING (survey_year)
LEFT JOIN results USING (survey_year, indicator_id, case_no)
GROUP BY ALL
