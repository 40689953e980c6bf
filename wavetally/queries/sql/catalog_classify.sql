-- uses: linked_rows
WITH subscales AS (
    SELECT l.indicator_id, r.topic_code, r.topic_name
    FROM (SELECT *, try_cast(split_part(indicator_id, '_', -1) AS INT) AS item_no FROM linked_rows) l
    JOIN decision_rules r
        ON l.indicator_id = r.target || printf('_%02d', item_no) AND item_no BETWEEN first_no AND last_no
    WHERE kind = 'subscale' AND r.topic_code IS NOT NULL
    QUALIFY rule_no = max(rule_no) OVER (PARTITION BY l.indicator_id)
)
SELECT indicator_id, respondent, category_code, category_name,
    coalesce(s.topic_code, l.topic_code) AS topic_code,
    if(s.topic_code IS NULL, l.topic_name, s.topic_name) AS topic_name,
    CASE
        WHEN scale_points IN ('4→4', '5→5', '6→6') THEN 'likert'
        WHEN scale_points = '2→2' THEN 'binary'
        WHEN scale_points = 'continuous' THEN 'continuous'
        ELSE 'excluded'
    END AS stat_type,
    nullif(nullif(var_w1, ''), '—') AS var_w1, nullif(nullif(var_w2, ''), '—') AS var_w2
FROM linked_rows l LEFT JOIN subscales s USING (indicator_id)
