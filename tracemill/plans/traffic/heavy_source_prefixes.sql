WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
-- Each step hands the packets that no longer prefix has claimed to their prefix, if it is heavy.
senders AS (
    SELECT trace_id, source, size, count(*) OVER (PARTITION BY trace_id) AS n FROM typed WHERE source IS NOT NULL
),
by_32 AS (SELECT *, if(20 * count(*) OVER (PARTITION BY trace_id, source) >= n, 32, NULL) AS claim FROM senders),
by_24 AS (
    SELECT * REPLACE (coalesce(claim,
        if(20 * count(*) OVER (PARTITION BY trace_id, source >> 8, claim) >= n, 24, NULL)) AS claim) FROM by_32
),
by_16 AS (
    SELECT * REPLACE (coalesce(claim,
        if(20 * count(*) OVER (PARTITION BY trace_id, source >> 16, claim) >= n, 16, NULL)) AS claim) FROM by_24
),
by_8 AS (
    SELECT * REPLACE (coalesce(claim,
        if(20 * count(*) OVER (PARTITION BY trace_id, source >> 24, claim) >= n, 8, NULL)) AS claim) FROM by_16
),
by_0 AS (
    SELECT * REPLACE (coalesce(claim, if(20 * count(*) OVER (PARTITION BY trace_id, claim) >= n, 0, NULL)) AS claim)
    FROM by_8
)
SELECT trace_id, prefix_len, (source >> (32 - prefix_len)) << (32 - prefix_len) AS prefix, count(*) AS packets,
    count(*) FILTER (claim = prefix_len) AS own_packets,
    coalesce(sum(size) FILTER (claim = prefix_len), 0)::BIGINT AS own_bytes
FROM by_0, (VALUES (32), (24), (16), (8), (0)) lengths(prefix_len) GROUP BY 1, 2, 3 HAVING own_packets > 0
