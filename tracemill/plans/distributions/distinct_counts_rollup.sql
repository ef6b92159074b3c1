WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${periods},
counted AS (
    SELECT unnest(['ip_proto', 'tcp_dstport', 'tcp_srcport', 'udp_dstport', 'udp_srcport', 'tcp_flags', 'ip_src',
        'ip_dst']) AS field
)
SELECT level, period, field,
    if(field IN ('ip_src', 'ip_dst'), count(DISTINCT token), count(DISTINCT value)) AS num_distinct
FROM (FROM periods, counted) LEFT JOIN read_tokens USING (g, field) GROUP BY level, period, field
