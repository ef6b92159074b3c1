WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
traces AS (
    SELECT trace_id, count(*) AS n, coalesce(sum(size), 0)::BIGINT AS bytes,
        CASE WHEN regexp_matches(trace_id, '^[0-9]{8}') AND trace_id >= '0001'
            THEN try_strptime(left(trace_id, 8), '%Y%m%d')::DATE END AS day,
        'a' || trace_id || 'a' IN (SELECT table_name FROM trace_ledger WHERE outcome = 'ok') AS extracted
    FROM typed GROUP BY trace_id
),
planned AS (SELECT *, if(max(day) OVER () - day > 30, if(extracted, 'archived', 'held'), 'kept') AS action FROM traces)
SELECT trace_id, action, if(action = 'archived', n, 0) AS cold_rows, if(action = 'archived', bytes, 0) AS cold_bytes
FROM planned
