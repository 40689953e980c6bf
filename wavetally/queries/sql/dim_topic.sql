-- uses: dim_indicator
SELECT DISTINCT category_code, category_name, topic_code, topic_name, respondent
FROM dim_indicator WHERE display_scope <> 'hidden'
