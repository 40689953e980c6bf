-- uses: answers_long, labelled_codes, winning_rules
WITH codes AS (
    SELECT respondent, survey_year, source_var, list(code) AS codes FROM labelled_codes GROUP BY ALL
), fills AS (
    SELECT DISTINCT survey_year, target AS source_var, 'binary' AS stat_type, 'unselected_to_zero' AS fill_tag
    FROM decision_rules WHERE kind = 'fill_zero'
), gates AS (
    SELECT target AS indicator_id, respondent, case_no, coalesce(raw_value = gate_value, false) AS on_base,
        format('base_aligned({}={})', gate_var, regexp_replace(gate_value::VARCHAR, '\.0$', '')) AS gate_tag
    FROM winning_rules JOIN personal_cells USING (respondent, survey_year)
    WHERE kind = 'base_align' AND source_var = gate_var AND NOT isnan(gate_value)
)
SELECT answers_long.*, nullif(concat(fill_tag, gate_tag), '') AS missing_fix,
    fill_tag IS NOT NULL AS is_filled,
    if(is_filled, coalesce(raw_value, 0), raw_value) AS step1,
    if(stat_type NOT IN ('likert', 'binary') OR codes IS NULL OR step1 IN codes OR (is_filled AND step1 = 0),
        step1, NULL) AS step2,
    if(NOT on_base, NULL, step2) AS step3,
    if((stat_type IN ('continuous', 'school_rate', 'school_count', 'score100') AND step3 < 0)
        OR (stat_type = 'score100' AND step3 > 100), NULL, step3) AS value
FROM answers_long
JOIN (SELECT indicator_id, stat_type FROM dim_indicator) USING (indicator_id)
LEFT JOIN codes USING (respondent, survey_year, source_var)
LEFT JOIN fills USING (survey_year, source_var, stat_type)
LEFT JOIN gates USING (indicator_id, respondent, case_no)
