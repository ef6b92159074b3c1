WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings},
stacks AS (
    SELECT trace_id, time_epoch, string_split(ip_proto, ',') AS a, string_split(ip_len, ',') AS b,
        string_split(ip_ttl, ',') AS c, string_split(ip_src, ',') AS d, string_split(ip_dst, ',') AS e,
        greatest(len(a), len(b), len(c), len(d), len(e)) AS depth
    FROM packets
),
layers AS (SELECT *, unnest(generate_series(1, depth)) AS layer FROM stacks WHERE depth >= 2)
SELECT trace_id, t.micros AS time_us, depth::INTEGER AS depth, layer::INTEGER AS layer, ra.number AS proto,
    rb.number AS length, rc.number AS ttl, rd.address AS src, re.address AS dst
FROM layers LEFT JOIN readings t ON t.token = time_epoch
LEFT JOIN readings ra ON ra.token = a[layer] LEFT JOIN readings rb ON rb.token = b[layer]
LEFT JOIN readings rc ON rc.token = c[layer] LEFT JOIN readings rd ON rd.token = d[layer]
LEFT JOIN readings re ON re.token = e[layer]
