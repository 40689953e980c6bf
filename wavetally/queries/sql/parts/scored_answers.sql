-- uses: answers_cleaned
SELECT a.*, topic_code, (value - scale_min) / (scale_max - scale_min) * 100 AS upright,
    if(reverse_item = 'Y', 100 - upright, upright) AS score
FROM answers_cleaned a JOIN dim_indicator USING (indicator_id)
WHERE value IS NOT NULL AND include_topic_mean = 'Y' AND scale_min <> scale_max
