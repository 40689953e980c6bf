nullif(nullif(regexp_replace(
    replace(replace(note, '★', ''), 'reviewer to confirm', 'to be confirmed'),
    '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'nan'), '')
