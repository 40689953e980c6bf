-- uses: published_statistics
WITH gaps AS (
    SELECT indicator_id, survey_year, display_scope,
        city.headline_value AS city_value, rural.headline_value AS rural_value,
        coalesce(city.n_valid, 0) AS city_n, coalesce(rural.n_valid, 0) AS rural_n,
        printf('%.4f', city_value - rural_value)::DOUBLE AS gap
    FROM (FROM published_statistics WHERE region_code = 1) city
    FULL JOIN (FROM published_statistics WHERE region_code = 2) rural
        USING (indicator_id, survey_year, display_scope)
    WHERE display_scope <> 'hidden'
)
SELECT * EXCLUDE (display_scope, earlier),
    if(survey_year = 2025 AND display_scope = 'series', printf('%.4f', gap - earlier)::DOUBLE, NULL)
        AS gap_change
FROM gaps LEFT JOIN (SELECT indicator_id, gap AS earlier FROM gaps WHERE survey_year = 2021)
    USING (indicator_id)
