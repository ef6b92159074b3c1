WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
patterns AS (
    SELECT trace_id, [source, src_port, destination, dst_port, protocol] AS places, count(*) AS packets,
        coalesce(sum(size), 0)::BIGINT AS bytes, count(*) / n AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY trace_id) AS n FROM typed)
    GROUP BY trace_id, n, CUBE (source, src_port, destination, dst_port, protocol)
    HAVING count(*) >= 2 AND 20 * count(*) >= n AND list_count(places) > 0
        AND list_count(places) + bit_count(grouping(source, src_port, destination, dst_port, protocol)) = 5
)
SELECT trace_id, array_to_string([coalesce(v::VARCHAR, '*') FOR v IN places], '|') AS pattern, packets, bytes, share
FROM patterns a
WHERE NOT EXISTS (
    FROM patterns b
    WHERE b.trace_id = a.trace_id AND b.packets = a.packets AND list_count(b.places) > list_count(a.places)
        AND list_bool_and([a.places[i] IS NULL OR a.places[i] IS NOT DISTINCT FROM b.places[i] FOR i IN range(1, 6)])
)
