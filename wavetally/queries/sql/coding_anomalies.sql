-- uses: answers_long, labelled_codes
WITH labelled AS (
    SELECT indicator_id, survey_year, code, true AS has_label
    FROM mapped_variables JOIN labelled_codes USING (respondent, survey_year, source_var)
    WHERE stat_type IN ('likert', 'binary')
), answered AS (
    SELECT indicator_id, survey_year, count(raw_value) AS n_answered
    FROM answers_long SEMI JOIN labelled USING (indicator_id, survey_year) GROUP BY ALL
), given AS (
    SELECT indicator_id, survey_year, raw_value AS code, count(*) AS n
    FROM answers_long WHERE raw_value IS NOT NULL GROUP BY ALL
)
SELECT indicator_id, survey_year, code, if(has_label, 'unused_code', 'undefined_code') AS problem,
    coalesce(n, 0) AS n_rows, n_answered
FROM labelled FULL JOIN given USING (indicator_id, survey_year, code)
JOIN answered USING (indicator_id, survey_year)
WHERE n IS NULL OR has_label IS NULL
