WITH latest AS (
    FROM school_registry QUALIFY case_no = max(case_no) OVER (PARTITION BY survey_year, schid)
)
SELECT survey_year, schid AS school_id, [ym1_db0_3, ym1_db0_1, ym1_db0_4] AS codes,
    [ym1_db2_1m, ym1_db2_1w, ym1_db2_2m, ym1_db2_2w, ym1_db2_3m, ym1_db2_3w] AS pupils
FROM latest WHERE survey_year = 2021
UNION ALL
SELECT survey_year, schid, [ym2_db0_3, ym2_db0_1, ym2_db0_4],
    [ym2_db2_1m, ym2_db2_1w, ym2_db2_2m, ym2_db2_2w, ym2_db2_3m, ym2_db2_3w]
FROM latest WHERE survey_year = 2025
