WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings},
headers AS (
    SELECT g, unnest(parts) AS token, generate_subscripts(parts, 1) AS layer
    FROM (SELECT g, string_split(ip_proto, ',') AS parts FROM scope)
),
sizes AS (SELECT g, count(number) AS num_pkts FROM scope LEFT JOIN readings ON token = frame_len GROUP BY g)
SELECT g AS trace_id, number AS proto, count(*) AS headers, count(*) FILTER (layer = 1) AS outer_headers,
    count(*) / nullif(num_pkts, 0) AS frac
FROM headers JOIN readings USING (token) JOIN sizes USING (g)
WHERE number IS NOT NULL GROUP BY g, number, num_pkts
