-- Each page with the longest rule that fits its host, or a parent of it, and its path.
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM (
    SELECT page_id,
        translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts.path AS path
    FROM (
        SELECT page_id,
            regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts
        FROM pages
    )
)
LEFT JOIN (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
) AS rules (rule_host, rule_path, verdict)
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY length(rule) DESC
