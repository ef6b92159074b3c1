WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
),
spam AS (
    SELECT before || word || after || '*' AS pattern, if(before = '', '.', '-') || word || after AS needle
    FROM unnest(['betting', 'casino', 'pills', 'porn', 'viagra', 'xxx']) words(word),
        unnest(['', '*-']) befores(before), unnest(['.', '-']) afters(after)
),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
    coalesce(arg_max(verdict, length(rule_host || rule_path)), if(count(pattern) > 0, 'block', 'allow')) AS verdict,
    if(count(rule_host) = 0, arg_max(pattern, (length(pattern), pattern)), NULL) AS spam_pattern
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
LEFT JOIN spam ON contains('.' || host, needle)
GROUP BY page_id, host, path
