-- uses: merged_microdata
SELECT indicator_id, survey_year, count(*) FILTER (outcome = 'inserted') AS n_inserted,
    count(*) FILTER (outcome = 'updated') AS n_updated, count(*) FILTER (outcome = 'kept') AS n_kept,
    count(*) AS n_rows, count(value) AS n_valid, sum(value) AS value_sum
FROM merged_microdata GROUP BY ALL
