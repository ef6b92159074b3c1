-- features: one row per group and feature. Needs readings and statistics.
token_tallies AS (
    SELECT g, field, count(*) AS all_tokens, count(*) FILTER (token <> '') AS filled_tokens,
        count(DISTINCT token) AS distinct_tokens, count(*) FILTER (token = '4') AS fours,
        count(*) FILTER (token = '6') AS sixes, count(*) FILTER (value = 1) AS ones
    FROM read_tokens GROUP BY g, field
),
per_field AS (
    SELECT * FROM (SELECT DISTINCT g, field FROM cells)
    LEFT JOIN statistics USING (g, field) LEFT JOIN token_tallies USING (g, field)
),
packet_counts AS (
    SELECT g, count(number) AS num_pkts FROM scope LEFT JOIN readings ON token = frame_len GROUP BY g
),
protocol_counts AS (
    SELECT c.g, name, coalesce(n, 0) AS headers, num_pkts
    FROM packet_counts c
    CROSS JOIN (VALUES ('icmp', 1), ('tcp', 6), ('udp', 17), ('gre', 47)) protocols(name, code)
    LEFT JOIN frequencies f ON f.g = c.g AND f.field = 'ip_proto' AND f.value = code
),
features AS (
    SELECT g, 'num_pkts' AS feature, num_pkts AS int_value FROM packet_counts
    UNION ALL BY NAME
    SELECT g, 'vol' AS feature, coalesce(total, 0) AS double_value FROM per_field WHERE field = 'frame_len'
    UNION ALL BY NAME
    SELECT g, unnest(['min_', 'max_', 'avg_', 'var_', 'stdev_', 'entropy_']) || field AS feature,
        unnest([min_value, max_value, avg_value, var_value, stdev_value, entropy]) AS double_value
    FROM per_field JOIN measured USING (field)
    UNION ALL BY NAME
    SELECT g, 'percentiles_' || field AS feature, percentiles AS array_value
    FROM per_field JOIN measured USING (field)
    UNION ALL BY NAME
    SELECT g, unnest(['frac_ipv4', 'frac_ipv6']) AS feature, unnest([fours, sixes]) / all_tokens AS double_value
    FROM per_field WHERE field = 'ip_version'
    UNION ALL BY NAME
    SELECT g, 'num_' || field AS feature,
        coalesce(if(field IN ('ip_src', 'ip_dst'), distinct_tokens, k), 0) AS int_value
    FROM per_field WHERE field LIKE '%port' OR field IN ('ip_proto', 'tcp_flags', 'ip_src', 'ip_dst')
    UNION ALL BY NAME
    SELECT g, 'most_used_' || field AS feature,
        if(field LIKE '%port', try_cast(trunc(most_used) AS INTEGER), try_cast(most_used AS BIGINT)) AS int_value
    FROM per_field WHERE field LIKE '%port' OR field IN ('ip_src', 'ip_dst')
    UNION ALL BY NAME
    SELECT g, 'frac_most_used_' || field AS feature,
        top_n / CASE field WHEN 'ip_src' THEN all_tokens WHEN 'ip_dst' THEN filled_tokens ELSE n END
            AS double_value
    FROM per_field WHERE field LIKE '%port' OR field IN ('ip_src', 'ip_dst')
    UNION ALL BY NAME
    SELECT g, 'frac_' || field AS feature, coalesce(ones, 0) / nullif(headers, 0) AS double_value
    FROM per_field JOIN protocol_counts USING (g) WHERE starts_with(field, 'tcp_flags_') AND name = 'tcp'
    UNION ALL BY NAME
    SELECT g, 'num_' || name || '_pkts' AS feature, headers AS int_value FROM protocol_counts
    UNION ALL BY NAME
    SELECT g, 'frac_' || name || '_pkts' AS feature, headers / nullif(num_pkts, 0) AS double_value
    FROM protocol_counts
)
