-- uses: registry_rows
SELECT survey_year, school_id, valid[1] AS region_code, valid[2] AS found_code, valid[3] AS coed_code,
    if(len(given) = 6, nullif(list_sum(given), 0), NULL) AS enrollment
FROM (
    SELECT *, list_transform(codes, lambda c: if(c > 0 AND c = floor(c), try_cast(c AS INT), NULL)) AS valid,
        list_filter(pupils, lambda n: n >= 0 AND NOT isnan(n)) AS given
    FROM registry_rows
)
