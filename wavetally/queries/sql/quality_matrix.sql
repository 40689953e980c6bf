-- uses: published_statistics
SELECT d.indicator_id, d.category_name, d.topic_name, d.respondent, d.indicator_name, d.stat_type,
    d.comparable, d.reverse_item, d.data_issue, d.response_base, d.caution,
    a.n_valid AS n_valid_2021, a.n_missing AS n_missing_2021, a.mean AS mean_2021,
    b.n_valid AS n_valid_2025, b.n_missing AS n_missing_2025, b.mean AS mean_2025
FROM dim_indicator d
LEFT JOIN (FROM published_statistics WHERE region_code = 0 AND survey_year = 2021) a USING (indicator_id)
LEFT JOIN (FROM published_statistics WHERE region_code = 0 AND survey_year = 2025) b USING (indicator_id)
