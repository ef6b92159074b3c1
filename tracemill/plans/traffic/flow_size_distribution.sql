WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed}, ${flows},
classes AS (
    SELECT trace_id, 1::BIGINT << (length(bin(packets)) - 1) AS least_packets, count(*) AS flows,
        sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes, avg(last_us - first_us) AS avg_duration_us
    FROM flows GROUP BY 1, 2
)
SELECT *, flows / sum(flows) OVER trace AS flow_share, bytes / nullif(sum(bytes) OVER trace, 0) AS byte_share
FROM classes WINDOW trace AS (PARTITION BY trace_id)
