SELECT 'dim_' || list_name AS table_name, code, label, if(list_name = 'region', NULL, detail) AS detail,
    if(list_name = 'wave', rank() OVER (PARTITION BY list_name ORDER BY try_cast(code AS INT)), NULL)::INT
        AS wave_no,
    if(list_name = 'category', 'provisional', NULL) AS classification_status
FROM code_lists
WHERE list_name = 'category'
    OR (list_name IN ('wave', 'region') AND regexp_full_match(code, '[1-9][0-9]{0,8}'))
