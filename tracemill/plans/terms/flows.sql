-- flows: one-way flows with an idle timeout of a minute. Needs typed.
usable AS (
    SELECT * REPLACE (coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port)
    FROM typed WHERE time_us + source + destination + protocol IS NOT NULL
),
marked AS (
    SELECT *, time_us - lag(time_us) OVER w > 60000000 AS starts FROM usable
    WINDOW w AS (PARTITION BY trace_id, source, destination, protocol, src_port, dst_port ORDER BY time_us)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER w AS flow FROM marked
    WINDOW w AS (PARTITION BY trace_id, source, destination, protocol, src_port, dst_port ORDER BY time_us)
),
flows AS (
    SELECT trace_id, source, destination, protocol, src_port, dst_port, min(time_us) AS first_us,
        max(time_us) AS last_us, count(*) AS packets, coalesce(sum(size), 0)::BIGINT AS bytes,
        coalesce(bit_or(flags), 0) AS flags
    FROM numbered GROUP BY trace_id, source, destination, protocol, src_port, dst_port, flow
)
