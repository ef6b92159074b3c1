WITH ${arrived}, scope AS (SELECT trace_id AS g, * FROM arrived), ${readings},
lags AS (
    SELECT trace_id, micros,
        max(micros) OVER (PARTITION BY trace_id ORDER BY line_pos ROWS UNBOUNDED PRECEDING) - micros AS lateness
    FROM split_lines LEFT JOIN readings ON token = if(len(f) = 23, f[1], NULL)
)
SELECT trace_id AS file_name, count(micros) AS timed_lines, count(*) FILTER (lateness > 0) AS late_lines,
    count(*) FILTER (lateness > 60000000) AS late_over_minute, coalesce(max(lateness), 0) AS max_late_us
FROM lags GROUP BY trace_id
