WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings},
travelled AS (
    SELECT trace_id, s.address AS source,
        list_min(list_filter([32, 64, 128, 255], lambda initial: initial >= t.whole)) - t.whole AS hops
    FROM scope
    JOIN readings s ON s.token = string_split(ip_src, ',')[1]
    JOIN readings t ON t.token = string_split(ip_ttl, ',')[1]
    WHERE s.address IS NOT NULL AND t.whole <= 255
),
usual AS (
    SELECT trace_id, source, hops AS usual_hops FROM travelled GROUP BY trace_id, source, hops
    QUALIFY row_number() OVER (PARTITION BY trace_id, source ORDER BY count(*) DESC, hops DESC) = 1
)
SELECT trace_id, source, usual_hops, min(hops) AS min_hops, max(hops) AS max_hops, count(*) AS packets,
    count(*) FILTER (abs(hops - usual_hops) > 3) AS suspect_packets
FROM travelled JOIN usual USING (trace_id, source)
GROUP BY trace_id, source, usual_hops
