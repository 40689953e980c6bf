SELECT * FROM decision_rules QUALIFY rule_no = max(rule_no) OVER (PARTITION BY kind, target)
