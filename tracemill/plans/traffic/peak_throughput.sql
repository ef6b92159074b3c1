WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
intervals AS (
    SELECT trace_id, span_sec, time_us AS start_us, count(*) OVER w AS packets,
        coalesce(sum(size) OVER w, 0)::BIGINT AS bytes
    FROM typed, (VALUES (1), (10)) spans(span_sec) WHERE time_us IS NOT NULL
    WINDOW w AS (
        PARTITION BY trace_id, span_sec ORDER BY time_us RANGE BETWEEN CURRENT ROW AND span_sec * 1000000 - 1 FOLLOWING
    )
)
SELECT *, 8 * bytes / span_sec AS bits_per_sec FROM intervals
QUALIFY row_number() OVER (PARTITION BY trace_id, span_sec ORDER BY bytes DESC, start_us) = 1
