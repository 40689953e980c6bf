-- uses: fact_indicator_wave, fact_headline, dim_topic
SELECT 'banned_suffix' AS rule_name, indicator_id AS subject,
    NOT EXISTS (FROM decision_rules WHERE kind = 'banned_suffix' AND ends_with(indicator_id, target))
        AS passed
FROM dim_indicator
UNION ALL
SELECT 'banned_variable', indicator_id, NOT EXISTS (
    FROM decision_rules r WHERE kind = 'banned_variable' AND r.respondent = d.respondent
        AND starts_with(var_w2, target))
FROM dim_indicator d
UNION ALL
SELECT 'issue_hidden', indicator_id, display_scope = 'hidden'
FROM dim_indicator WHERE indicator_id IN (SELECT target FROM decision_rules WHERE kind = 'data_issue')
UNION ALL
SELECT 'single_year', indicator_id,
    indicator_id NOT IN (SELECT indicator_id FROM fact_indicator_wave WHERE survey_year = 2021)
        AND topic_code NOT IN (SELECT topic_code FROM fact_headline)
FROM dim_indicator WHERE display_scope = 'single_year'
UNION ALL
SELECT 'misfit_noted', indicator_id, include_topic_mean = 'N' AND EXISTS (
    FROM fact_topic_wave t
    WHERE t.topic_code = d.topic_code AND t.respondent = d.respondent AND contains(t.caution, d.indicator_id))
FROM dim_indicator d WHERE indicator_id IN (SELECT target FROM decision_rules WHERE kind = 'misfit')
UNION ALL
SELECT 'likert_bounds', indicator_id, coalesce(scale_min <> scale_max, false)
FROM dim_indicator WHERE stat_type = 'likert'
UNION ALL
SELECT 'hidden_topic', topic_code, topic_code NOT IN (
    SELECT topic_code FROM dim_topic UNION SELECT topic_code FROM fact_topic_wave
    UNION SELECT topic_code FROM fact_headline)
FROM dim_indicator GROUP BY topic_code HAVING bool_and(display_scope = 'hidden')
UNION ALL
SELECT 'status', unnest(['fact_headline', 'dim_category']), true
