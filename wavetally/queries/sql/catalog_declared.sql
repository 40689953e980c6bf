-- uses: codebook_read, linked_rows
WITH declared AS (
    SELECT * REPLACE (
        nullif(respondent, '') AS respondent, nullif(stat_type, '') AS stat_type,
        nullif(nullif(var_w1, ''), '—') AS var_w1, nullif(nullif(var_w2, ''), '—') AS var_w2)
    FROM declared_indicators ANTI JOIN linked_rows USING (indicator_id)
), latest AS (
    SELECT respondent, source_var AS var_w2, variable_label, min(code) AS low, max(code) AS high,
        arg_min(option_label, code) AS low_label, arg_max(option_label, code) AS high_label
    FROM codebook_read WHERE survey_year = 2025 GROUP BY ALL
)
SELECT indicator_id, respondent, nullif(indicator_name, '') AS indicator_name, var_w1, var_w2, stat_type,
    'continuous' AS scale_points, 0::DOUBLE AS scale_min, 100::DOUBLE AS scale_max,
    NULL::VARCHAR AS scale_min_label, NULL::VARCHAR AS scale_max_label, nullif(link_grade, '') AS link_grade,
    CASE link_grade[1] WHEN '①' THEN 'Y' WHEN '②' THEN 'conditional' ELSE 'N' END AS comparable
FROM declared WHERE kind = 'score'
UNION ALL
SELECT indicator_id, respondent, nullif(variable_label, ''), var_w1, var_w2, stat_type,
    if(low IS NULL, 'continuous', '5 points'), low, high, nullif(low_label, ''), nullif(high_label, ''),
    if(var_w1 IS NULL, '④', '②'), if(comparable IN ('Y', 'conditional'), comparable, 'N')
FROM declared LEFT JOIN latest USING (respondent, var_w2) WHERE kind = 'extra'
