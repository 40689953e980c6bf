-- uses: school_duplicates_collapse
SELECT survey_year, sum(forms)::BIGINT AS n_forms, count(*) AS n_schools,
    count(*) FILTER (forms > 1) AS n_repeating_schools, sum(conflicts)::BIGINT AS n_conflicts,
    count(*) FILTER (conflicts > 0) AS n_conflict_schools
FROM (
    SELECT survey_year, school_id, n_forms AS forms,
        count(*) FILTER (missing_fix = 'duplicate_conflict') AS conflicts
    FROM school_duplicates_collapse GROUP BY ALL
)
GROUP BY ALL
