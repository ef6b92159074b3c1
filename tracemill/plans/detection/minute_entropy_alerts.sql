WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
counts AS (
    SELECT trace_id, time_us // 60000000 * 60 AS minute_sec, property, value, count(*) AS copies
    FROM typed UNPIVOT (value FOR property IN (source, destination, src_port, dst_port))
    WHERE time_us IS NOT NULL GROUP BY ALL
),
entropies AS (
    SELECT trace_id, minute_sec, property, n::BIGINT AS n, sum(copies / n * log2(n / copies)) AS entropy_bits
    FROM (SELECT *, sum(copies) OVER (PARTITION BY trace_id, minute_sec, property) AS n FROM counts) GROUP BY ALL
),
medians AS (
    SELECT trace_id, property, list(entropy_bits ORDER BY entropy_bits)[(count(*) + 1) // 2] AS median_bits
    FROM entropies GROUP BY ALL
)
SELECT entropies.*, median_bits, round(abs(entropy_bits - median_bits), 6) > 1.5 AS alert
FROM entropies JOIN medians USING (trace_id, property)
