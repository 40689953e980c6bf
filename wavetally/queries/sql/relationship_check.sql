-- uses: fact_indicator_wave, fact_indicator_dist, fact_headline, code_dimensions, dim_topic, dim_school
WITH links (link, child_table, parent_table) AS (
    VALUES (1, 'fact_indicator_wave', 'dim_indicator'), (2, 'fact_indicator_wave', 'dim_category'),
        (3, 'fact_indicator_wave', 'dim_region'), (4, 'fact_indicator_wave', 'dim_wave'),
        (5, 'fact_indicator_wave', 'dim_topic'), (6, 'fact_topic_wave', 'dim_topic'),
        (7, 'fact_headline', 'dim_topic'), (8, 'fact_indicator_dist', 'dim_value_label'),
        (9, 'micro', 'dim_indicator'), (10, 'micro', 'dim_school')
), children (link, parts) AS (
    SELECT 1, [indicator_id] FROM fact_indicator_wave
    UNION ALL SELECT 2, [category_code] FROM fact_indicator_wave
    UNION ALL SELECT 3, [region_code::VARCHAR] FROM fact_indicator_wave
    UNION ALL SELECT 4, [survey_year::VARCHAR] FROM fact_indicator_wave
    UNION ALL SELECT 5, [category_code, topic_code, respondent] FROM fact_indicator_wave
    UNION ALL SELECT 6, [category_code, topic_code, respondent] FROM fact_topic_wave
    UNION ALL SELECT 7, [category_code, topic_code, respondent] FROM fact_headline
    -- An answer of -0 equals the code 0, but would print differently.
    UNION ALL SELECT 8, [indicator_id, survey_year::VARCHAR, if(code = 0, 0, code)::VARCHAR]
    FROM fact_indicator_dist
    UNION ALL SELECT 9, [indicator_id] FROM micro_publish
    UNION ALL SELECT 10, [survey_year::VARCHAR, school_id::VARCHAR] FROM micro_publish
), parent_rows (parent_table, parts) AS (
    SELECT 'dim_indicator', [indicator_id] FROM dim_indicator
    UNION ALL SELECT table_name, [code] FROM code_dimensions
    UNION ALL SELECT 'dim_topic', [category_code, topic_code, respondent] FROM dim_topic
    UNION ALL SELECT 'dim_value_label', [indicator_id, survey_year::VARCHAR, code::VARCHAR]
    FROM dim_value_label
    UNION ALL SELECT 'dim_school', [survey_year::VARCHAR, school_id::VARCHAR] FROM dim_school
), parents AS (
    SELECT parent_table, parts, count(*) AS n FROM parent_rows GROUP BY ALL
), marked AS (
    SELECT *, (n IS NULL OR list_count(parts) < len(parts)) AND NOT (link = 3 AND parts = ['0']) AS is_orphan
    FROM links LEFT JOIN children USING (link) LEFT JOIN parents USING (parent_table, parts)
)
SELECT child_table, parent_table, count(parts) AS n_rows, count(parts) FILTER (is_orphan) AS n_orphans,
    count(DISTINCT parts) FILTER (is_orphan) AS n_orphan_keys,
    (SELECT count(*) FROM parents p WHERE p.parent_table = marked.parent_table AND p.n > 1)
        AS n_repeated_parent_keys
FROM marked GROUP BY child_table, parent_table
