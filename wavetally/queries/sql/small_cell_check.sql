-- uses: micro_publish, fact_indicator_wave
WITH base AS (
    SELECT f.indicator_id, f.survey_year, f.region_code, school_id,
        count(school_id) OVER (PARTITION BY f.indicator_id, f.survey_year, f.region_code, school_id) AS size
    FROM fact_indicator_wave f JOIN micro_publish m
        ON m.indicator_id = f.indicator_id AND m.survey_year = f.survey_year AND f.region_code IN (0, m.region_code)
    WHERE CASE
        WHEN n_payers > 0 THEN value > 0
        WHEN stat_type = 'school_rate' THEN value IS NOT NULL AND enrollment_denominator > 0
        ELSE value IS NOT NULL
    END
)
SELECT indicator_id, survey_year, region_code, n_valid, count(size) AS n_base,
    count(DISTINCT school_id) AS n_schools, max(size) / n_base * 100 AS largest_school_pct,
    CASE
        WHEN n_base = 0 THEN 'no_answers'
        WHEN n_base < 10 THEN 'few_answers'
        WHEN n_schools < 3 THEN 'few_schools'
        WHEN largest_school_pct > 50 THEN 'dominant_school'
    END AS problem
FROM fact_indicator_wave LEFT JOIN base USING (indicator_id, survey_year, region_code)
WHERE display_scope <> 'hidden'
GROUP BY indicator_id, survey_year, region_code, n_valid
