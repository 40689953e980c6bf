-- uses: stream_current_answers
SELECT * EXCLUDE exported_at FROM stream_current_answers
