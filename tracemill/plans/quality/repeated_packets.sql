WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}
SELECT trace_id, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows,
    count(*) FILTER (copies > 1) AS repeated_rows, max(copies) AS max_copies,
    coalesce(sum((copies - 1) * whole), 0)::BIGINT AS extra_bytes
FROM (SELECT *, count(*) AS copies FROM packets GROUP BY ALL) LEFT JOIN readings ON token = frame_len
GROUP BY trace_id
