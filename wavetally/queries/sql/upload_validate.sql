-- uses: screened_lines
SELECT upload_id, count(*) AS n_lines, count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(*) FILTER (verdict = 'missing_key') AS n_missing_key,
    count(*) FILTER (verdict = 'unknown_wave') AS n_unknown_wave,
    count(*) FILTER (verdict = 'unknown_indicator') AS n_unknown_indicator,
    count(*) FILTER (verdict = 'out_of_range') AS n_out_of_range
FROM screened_lines GROUP BY ALL
