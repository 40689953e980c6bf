-- uses: fact_topic_wave, uploaded_statistics
WITH facts AS (FROM uploaded_statistics WHERE survey_year = 2026),
    earlier AS (FROM fact_topic_wave WHERE survey_year = 2025),
    later AS (${topics_of_facts})
FROM (${change_from_earlier_to_later})
