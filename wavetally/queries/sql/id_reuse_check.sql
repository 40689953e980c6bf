WITH latest AS (
    SELECT survey_year, stuid, sex FROM student_answers WHERE stuid IS NOT NULL
    QUALIFY case_no = max(case_no) OVER (PARTITION BY survey_year, stuid)
), reused AS (
    SELECT a.sex AS earlier, b.sex AS later FROM latest a JOIN latest b USING (stuid)
    WHERE a.survey_year = 2021 AND b.survey_year = 2025
)
SELECT (SELECT count(*) FROM latest WHERE survey_year = 2021) AS n_ids_2021,
    (SELECT count(*) FROM latest WHERE survey_year = 2025) AS n_ids_2025,
    (SELECT count(*) FROM reused) AS n_reused, count(*) AS n_compared,
    avg((earlier = later)::INT) * 100 AS same_sex_pct,
    100 * (avg(2 - earlier) * avg(2 - later) + avg(earlier - 1) * avg(later - 1)) AS chance_pct
FROM reused WHERE earlier IN (1, 2) AND later IN (1, 2)
