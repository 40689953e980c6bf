-- uses: dim_indicator
SELECT code AS category_code, label AS category_name, detail AS main_respondents,
    (SELECT count(*) FROM dim_indicator d WHERE d.category_code = code AND d.category_name = label)
        AS n_indicators
FROM code_lists WHERE list_name = 'category'
