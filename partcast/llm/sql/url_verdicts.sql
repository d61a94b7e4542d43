WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
       coalesce(r.verdict, if(
           regexp_matches(p.host, '(^|[^a-z])(adult|betting|casino|gambling|porn|spam|warez|xxx)($|[^a-z])'),
           'block', 'allow'
       )) AS verdict
FROM located p
LEFT JOIN rules r ON suffix('.' || p.host, '.' || r.host) AND prefix(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
