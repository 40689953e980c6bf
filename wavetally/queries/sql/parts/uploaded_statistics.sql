-- uses: upload_current_answers
WITH micro AS (FROM upload_current_answers)
FROM (${statistics_of_micro})
