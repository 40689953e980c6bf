-- uses: catalog_classify, catalog_scales, catalog_comparability, catalog_notes, catalog_declared
WITH graded AS (
    SELECT c.*, category_code, category_name, topic_code, topic_name, d.caution AS note
    FROM catalog_declared c JOIN declared_indicators d USING (indicator_id)
), together AS (
    SELECT indicator_id, c.category_code, c.category_name, c.topic_code, c.topic_name, c.respondent,
        question_name, item_name, indicator_name, c.var_w1, c.var_w2, stat_type, scale_points,
        scale_min, scale_max, scale_min_label, scale_max_label, positive_code, reverse_item, comparable,
        n.data_issue, response_base, n.caution, display_scope, include_topic_mean, reverse_scope
    FROM catalog_classify c
    JOIN linked_rows USING (indicator_id)
    JOIN catalog_scales USING (indicator_id)
    JOIN catalog_comparability USING (indicator_id)
    JOIN catalog_notes n USING (indicator_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (link_grade, note), topic_name AS question_name, indicator_name AS item_name,
        'N' AS reverse_item, ${scrubbed_note} AS caution,
        if(indicator_id IN (SELECT target FROM decision_rules WHERE kind = 'reverse'),
            'construct_mean', 'none') AS reverse_scope
    FROM (${display_of_graded})
)
SELECT * REPLACE (
    nullif(category_name, '') AS category_name, nullif(topic_name, '') AS topic_name,
    nullif(question_name, '') AS question_name, nullif(item_name, '') AS item_name,
    nullif(category_code, '') AS category_code, nullif(topic_code, '') AS topic_code,
    nullif(respondent, '') AS respondent, nullif(scale_points, '') AS scale_points)
FROM together
