WITH entries AS (
    SELECT respondent, survey_year, source_var,
        unnest(value_labels) AS entry, generate_subscripts(value_labels, 1) AS place
    FROM codebook
), options AS (
    SELECT respondent, survey_year, source_var, entry.code AS code,
        nfc_normalize(coalesce(entry.label, '')) AS option_label
    FROM entries
    WHERE NOT isnan(entry.code)
    QUALIFY place = max(place) OVER (PARTITION BY respondent, survey_year, source_var, entry.code)
)
SELECT respondent, survey_year, source_var,
    nfc_normalize(coalesce(label, '')) AS variable_label, code, option_label
FROM codebook LEFT JOIN options USING (respondent, survey_year, source_var)
