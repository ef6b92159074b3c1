WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
services AS (
    SELECT left(trace_id, 6) AS trace_month, protocol, least(src_port, dst_port) AS service_port, count(*) AS packets,
        coalesce(sum(size), 0)::BIGINT AS bytes, len(list_distinct(list(source) || list(destination))) AS hosts,
        count(DISTINCT left(trace_id, 8)) AS days,
        list(size ORDER BY size NULLS LAST)[(count(size) + 1) // 2] AS median_size
    FROM typed WHERE src_port IS NOT NULL AND dst_port IS NOT NULL GROUP BY ALL
)
SELECT trace_month, protocol, service_port, packets, bytes,
    bytes / nullif(sum(bytes) OVER (PARTITION BY trace_month), 0) AS byte_share, hosts, days, median_size
FROM services
