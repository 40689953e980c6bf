-- uses: delivery_build
SELECT (SELECT count(*) FROM delivery_build WHERE kind = 'dimension') AS n_dim_tables,
    (SELECT count(*) FROM delivery_build WHERE kind = 'fact') AS n_fact_tables,
    (SELECT count(*) FROM delivery_build WHERE kind = 'micro') AS n_micro_tables,
    count(*) AS n_indicators, count(*) FILTER (comparable = 'Y') AS n_comparable,
    count(*) FILTER (comparable = 'conditional') AS n_conditional,
    count(*) FILTER (comparable = 'N') AS n_not_comparable,
    (SELECT count(*) FROM code_lists WHERE list_name = 'category') AS n_categories,
    count(DISTINCT category_code) FILTER (display_scope <> 'hidden') AS n_visible_categories,
    count(DISTINCT topic_code) FILTER (display_scope <> 'hidden') AS n_visible_topics,
    (SELECT count(*) FROM micro_publish) AS n_micro_rows,
    (SELECT count(*) FROM dim_cross_respondent) AS n_pairs,
    (SELECT count(*) FROM dim_cross_respondent WHERE is_valid = 'Y') AS n_valid_pairs,
    (SELECT count(*) FROM fact_indicator_wave) AS n_fact_rows,
    (SELECT count(DISTINCT topic_code) FROM fact_topic_wave) AS n_fact_topics,
    (SELECT count(*) FROM fact_headline) AS n_headlines
FROM dim_indicator
