WITH RECURSIVE scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
edges AS MATERIALIZED (
    SELECT source, destination, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM typed WHERE source <> destination GROUP BY source, destination
),
hosts AS MATERIALIZED (
    SELECT address, address NOT IN (SELECT source FROM edges) AS silent, count(*) OVER () AS n
    FROM (SELECT source AS address FROM edges UNION SELECT destination FROM edges)
),
ranks AS (
    SELECT address, silent, 1 / n AS score, 0 AS step FROM hosts
    UNION ALL
    SELECT h.address, h.silent, 0.15 / n + 0.85 * (coalesce(received, 0) + spread / n), step + 1
    FROM hosts h
    CROSS JOIN (SELECT coalesce(sum(score) FILTER (silent), 0) AS spread, max(step) AS step FROM ranks)
    LEFT JOIN (
        SELECT destination, sum(score * share) AS received FROM ranks JOIN edges ON source = address GROUP BY destination
    ) ON destination = h.address
    WHERE step < 20
)
SELECT address, score, (SELECT count(*) FROM edges WHERE destination = address) AS senders FROM ranks WHERE step = 20
