-- uses: linked_rows, catalog_comparability, winning_rules
WITH flagged AS (
    SELECT *, CASE
        WHEN indicator_id IN (SELECT target FROM winning_rules WHERE kind = 'reverse') THEN 'Y'
        WHEN indicator_id IN (SELECT target FROM winning_rules WHERE kind = 'misfit') THEN 'misfit'
        ELSE 'N'
    END AS reverse_item,
    (SELECT note FROM winning_rules WHERE kind = 'conditional_base' AND target = indicator_id) AS base
    FROM linked_rows JOIN catalog_comparability USING (indicator_id)
), scrubbed AS (
    SELECT *, list_transform([base, data_issue, caution || CASE reverse_item
        WHEN 'Y' THEN ' / Reversed in the topic mean.'
        WHEN 'misfit' THEN ' / Left out of the topic mean.'
        ELSE ''
    END], lambda note: ${scrubbed_note}) AS notes
    FROM flagged
)
SELECT indicator_id,
    nullif(if(item_name = '', question_name, question_name || ' - ' || item_name), '') AS indicator_name,
    section || '>' || area AS source_area, reverse_item,
    if(reverse_item = 'Y', 'construct_mean', 'none') AS reverse_scope,
    notes[1] AS response_base, notes[2] AS data_issue, notes[3] AS caution
FROM scrubbed
