SELECT *, if(stat_type = 'likert' AND display_scope <> 'hidden'
    AND indicator_id NOT IN (SELECT target FROM decision_rules WHERE kind = 'misfit'),
    'Y', 'N') AS include_topic_mean
FROM (
    SELECT *, CASE
        WHEN EXISTS (FROM decision_rules r WHERE r.kind = 'single_year' AND starts_with(indicator_id, target))
            THEN 'single_year'
        WHEN comparable = 'N' THEN 'hidden'
        ELSE 'series'
    END AS display_scope
    FROM graded
)
