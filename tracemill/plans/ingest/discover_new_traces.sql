WITH files AS (
    SELECT trim(parts[-1], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS name,
        sum(size_bytes)::BIGINT AS size_bytes
    FROM (SELECT string_split(file_path, '/') AS parts, size_bytes FROM file_listing)
    WHERE parts[-2] = 'extracted' GROUP BY name
)
SELECT name AS trace_id, regexp_full_match(name, '[0-9]{12}') AS is_trace,
    if(is_trace, left(name, 8), NULL) AS trace_date, 'a' || name || 'a' AS table_name, size_bytes,
    row_number() OVER (ORDER BY name)::INTEGER AS position
FROM files WHERE name NOT IN (SELECT trace_id FROM packets)
