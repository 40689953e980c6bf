-- uses: dim_indicator
SELECT indicator_id FROM dim_indicator
WHERE stat_type = 'continuous' AND indicator_id IN (SELECT target FROM decision_rules WHERE kind = 'cost')
