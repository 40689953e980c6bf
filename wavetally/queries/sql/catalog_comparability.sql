-- uses: catalog_classify, linked_rows, winning_rules
WITH issues AS (
    SELECT target AS indicator_id, kind, note
    FROM winning_rules
    WHERE kind IN ('cost', 'base_align', 'data_issue')
    QUALIFY row_number() OVER (
        PARTITION BY target ORDER BY list_position(['cost', 'base_align', 'data_issue'], kind)) = 1
), graded AS (
    SELECT indicator_id, stat_type, nullif(note, '') AS data_issue,
        CASE
            WHEN stat_type = 'excluded' THEN 'N'
            WHEN kind IN ('cost', 'base_align') THEN 'conditional'
            WHEN kind = 'data_issue' THEN 'N'
            WHEN link_grade LIKE '①%' THEN 'Y'
            WHEN link_grade LIKE '②%' THEN 'conditional'
            ELSE 'N'
        END AS comparable
    FROM catalog_classify JOIN linked_rows USING (indicator_id) LEFT JOIN issues USING (indicator_id)
)
SELECT indicator_id, comparable, data_issue, display_scope, include_topic_mean FROM (${display_of_graded})
