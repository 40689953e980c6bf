SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS n_lines,
    count(DISTINCT upload_id) AS n_uploads, count(DISTINCT school_id) AS n_schools,
    count(*) FILTER (delay > 86400) AS n_late, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (
    SELECT DISTINCT ON (line_id) *, (epoch_us(received_at) - epoch_us(exported_at)) / 1e6 AS delay
    FROM micro_uploads
)
GROUP BY ALL
