WITH body AS (
    SELECT row_no, list_transform(range(1, 14), lambda i: nfc_normalize(coalesce(cells[i], ''))) AS c
    FROM mapping_sheets
    WHERE sheet = 'link' AND row_no > 2 AND cells[1] <> ''
)
SELECT row_no, c[1] AS indicator_id, c[2] AS respondent, c[3] AS section, c[4] AS area,
    c[5] AS question_name, c[6] AS item_name, c[7] AS var_w1, c[8] AS var_w2, c[9] AS link_grade,
    c[10] AS scale_points, c[11] AS cross_respondent, c[12] AS needs_check, c[13] AS caution
FROM body
