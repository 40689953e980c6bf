-- uses: catalog_classify, labelled_codes
WITH codes AS (
    SELECT indicator_id, stat_type, code, arg_max(nullif(option_label, ''), survey_year) AS label
    FROM catalog_classify c JOIN labelled_codes l
        ON l.respondent = c.respondent
        AND source_var = CASE survey_year WHEN 2021 THEN var_w1 WHEN 2025 THEN var_w2 END
    GROUP BY ALL
), scales AS (
    SELECT indicator_id, min(code) AS scale_min, max(code) AS scale_max,
        arg_min_null(label, code) AS scale_min_label, arg_max_null(label, code) AS scale_max_label
    FROM codes GROUP BY ALL
), positive AS (
    SELECT indicator_id, max(code) AS positive_code
    FROM codes JOIN decision_rules ON contains(coalesce(label, ''), target)
    WHERE stat_type = 'binary' AND kind = 'positive_word'
    GROUP BY ALL
)
SELECT indicator_id, scale_min, scale_max, scale_min_label, scale_max_label, positive_code
FROM catalog_classify LEFT JOIN scales USING (indicator_id) LEFT JOIN positive USING (indicator_id)
