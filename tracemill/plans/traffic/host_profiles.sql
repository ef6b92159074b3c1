WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
sent AS (
    SELECT trace_id, source AS address, count(*) AS n, sum(size) AS volume, count(DISTINCT destination) AS peers,
        count(DISTINCT dst_port) AS ports, first(dst_port ORDER BY uses DESC, dst_port DESC) AS top_port
    FROM (SELECT *, count(dst_port) OVER (PARTITION BY trace_id, source, dst_port) AS uses FROM typed)
    WHERE source IS NOT NULL GROUP BY trace_id, source
),
received AS (
    SELECT trace_id, destination AS address, count(*) AS n, sum(size) AS volume, count(DISTINCT source) AS peers
    FROM typed WHERE destination IS NOT NULL GROUP BY trace_id, destination
)
SELECT trace_id, address, coalesce(s.n, 0) AS packets_out, coalesce(s.volume, 0)::BIGINT AS bytes_out,
    coalesce(s.peers, 0) AS peers_out, coalesce(s.ports, 0) AS ports_out, top_port, coalesce(r.n, 0) AS packets_in,
    coalesce(r.volume, 0)::BIGINT AS bytes_in, coalesce(r.peers, 0) AS peers_in,
    row_number() OVER (PARTITION BY trace_id ORDER BY coalesce(s.volume, 0) DESC, address DESC) AS talker_rank
FROM sent s FULL JOIN received r USING (trace_id, address)
