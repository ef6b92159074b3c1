WITH scope AS (SELECT left(trace_id, 8) AS g, * FROM packets), ${readings}, ${statistics}, ${features},
kinds AS (
    SELECT g, name AS kind, headers AS n, num_pkts AS base FROM protocol_counts
    UNION ALL
    SELECT g, unnest(['ipv4', 'ipv6']), unnest([coalesce(fours, 0), coalesce(sixes, 0)]), coalesce(all_tokens, 0)
    FROM per_field WHERE field = 'ip_version'
    UNION ALL
    SELECT g, replace(field, 'tcp_flags_', ''), coalesce(ones, 0), headers
    FROM per_field JOIN protocol_counts USING (g) WHERE starts_with(field, 'tcp_flags_') AND name = 'tcp'
)
SELECT g AS trace_date, kind, n, base, n / nullif(base, 0) AS share,
    sum(n) OVER w / nullif(sum(base) OVER w, 0) AS share_7
FROM kinds WINDOW w AS (PARTITION BY kind ORDER BY g ROWS 6 PRECEDING)
