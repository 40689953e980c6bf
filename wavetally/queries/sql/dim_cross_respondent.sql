WITH body AS (
    SELECT list_transform(range(1, 16), lambda i: nfc_normalize(coalesce(cells[i], ''))) AS c
    FROM mapping_sheets
    WHERE sheet = 'cross' AND row_no > 2 AND cells[1] <> ''
)
SELECT nullif(c[3], '') AS pair, nullif(c[4], '') AS topic, if(c[2] = 'kept', 'Y', 'N') AS is_valid,
    if(c[2] = 'kept', NULL, nullif(
        replace(replace(replace(c[2], 'broken(', ''), ' unselected', ' not asked'), ')', ''), ''))
        AS invalid_reason,
    nullif(c[14], '') AS scale,
    nullif(regexp_replace(replace(c[15], '★', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS note
FROM body
