WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings},
bases AS (
    SELECT g, field,
        CASE field WHEN 'ip_src' THEN count(*) WHEN 'ip_dst' THEN count(nullif(token, '')) ELSE count(value) END AS base
    FROM read_tokens WHERE field LIKE '%port' OR field IN ('ip_src', 'ip_dst') GROUP BY g, field
)
SELECT g AS trace_id, field,
    row_number() OVER (PARTITION BY g, field ORDER BY count(*) DESC, value DESC)::INTEGER AS position,
    value, count(*) AS n, count(*) / base AS share
FROM field_values JOIN bases USING (g, field) GROUP BY g, field, value, base QUALIFY position <= 10
