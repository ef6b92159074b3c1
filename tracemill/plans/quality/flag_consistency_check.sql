WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings},
flag_cells AS (
    SELECT g, tcp_flags, unnest(['ack', 'cwr', 'fin', 'ecn', 'ns', 'push', 'syn', 'urg']) AS flag,
        unnest([16, 128, 1, 64, 256, 8, 2, 32]) AS mask,
        unnest([tcp_flags_ack, tcp_flags_cwr, tcp_flags_fin, tcp_flags_ecn, tcp_flags_ns, tcp_flags_push,
            tcp_flags_syn, tcp_flags_urg]) AS own
    FROM scope
),
headers AS (
    SELECT g, flag, mask, unnest(string_split(coalesce(tcp_flags, ''), ',')) AS word_token,
        unnest(string_split(own, ',')) AS own_token
    FROM flag_cells
)
SELECT g AS trace_id, flag, count(w.word + o.number) AS compared,
    count(*) FILTER ((w.word & mask <> 0) <> (o.number = 1)) AS mismatches,
    count(w.word) FILTER (o.number IS NULL) AS word_only, count(o.number) FILTER (w.word IS NULL) AS column_only
FROM headers LEFT JOIN readings w ON w.token = word_token LEFT JOIN readings o ON o.token = own_token
GROUP BY g, flag
