-- Every rule is tried on every URL.
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        lower(regexp_extract(coalesce(url, ''), '://([^#]*)', 1)) AS address
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns AS (
    SELECT unnest(['^casino^', '^poker^', '^betting^', '^free-bets^', '^porn^', '^xxx^', '^adult-x^',
        '^cheap^*pills^', '^viagra^', '^ads^*track^', '^adserver^', '^spam-farm^', '^link-farm^']) AS pattern
), by_site AS (
    SELECT page_id, arg_max(site || prefix, length(site || prefix)) AS rule,
        arg_max(verdict, length(site || prefix)) AS verdict
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id
), by_pattern AS (
    SELECT page_id, arg_max(pattern, (length(pattern), pattern)) AS pattern
    FROM parts JOIN patterns
        ON regexp_matches(' ' || address || ' ', replace(replace(pattern, '*', '.*'), '^', '[^a-z0-9]'))
    GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
