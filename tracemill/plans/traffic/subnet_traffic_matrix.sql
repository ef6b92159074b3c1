WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
matrix AS (
    SELECT left(trace_id, 8) AS trace_date, printf('%d.%d.0.0/16', source >> 24, (source >> 16) % 256) AS src_net,
        printf('%d.%d.0.0/16', destination >> 24, (destination >> 16) % 256) AS dst_net, count(*) AS packets,
        coalesce(sum(size), 0)::BIGINT AS bytes, count(DISTINCT (source, destination)) AS host_pairs
    FROM typed WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
)
SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY trace_date), 0) AS byte_share FROM matrix
