-- uses: cleaning_steps
SELECT indicator_id, survey_year, count(*) AS n_rows, count(*) - count(raw_value) AS n_raw_missing,
    count(step1) - count(raw_value) AS n_filled, count(step1) - count(step2) AS n_undefined,
    count(step2) - count(step3) AS n_off_base, count(step3) - count(value) AS n_out_of_range,
    count(value) AS n_valid
FROM cleaning_steps GROUP BY ALL
