-- uses: micro_publish
WITH counted AS (
    SELECT unnest(['survey_year', 'respondent', 'respondent_id', 'school_id', 'indicator_id', 'value',
            'missing_fix', 'region_code', 'enrollment_denominator']) AS column_name,
        unnest(range(1, 10))::INT AS col_no,
        unnest([count(survey_year), count(respondent), count(respondent_id), count(school_id),
            count(indicator_id),
            count(value), count(missing_fix), count(region_code), count(enrollment_denominator)]) AS n_filled,
        count(*) AS n
    FROM micro_publish
), named AS (
    FROM counted LEFT JOIN code_lists ON list_name = 'header' AND code = column_name
)
SELECT column_name, col_no,
    if(label <> '' AND NOT EXISTS (
        FROM named other
        WHERE other.col_no <> own.col_no AND lower(own.label) IN (other.column_name, lower(other.label))
    ), label, column_name) AS header,
    n_filled, n - n_filled AS n_blank
FROM named own
