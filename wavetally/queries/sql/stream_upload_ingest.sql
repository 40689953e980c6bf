-- uses: screened_lines
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, verdict, count(*) AS n_lines,
    count(DISTINCT upload_id) AS n_uploads
FROM screened_lines GROUP BY ALL
