WITH files AS (SELECT string_split(file_path, '/') AS parts FROM file_listing),
sightings AS (
    SELECT split_part(parts[-1], '.', 1) AS id, 'captured' AS stage FROM files WHERE parts[-2] = 'unzipped'
    UNION ALL SELECT parts[-1], 'extracted' FROM files WHERE parts[-2] = 'extracted'
    UNION ALL SELECT trace_id, 'stored' FROM packets
    UNION ALL SELECT table_name[2:-2], 'processed' FROM trace_ledger WHERE outcome = 'ok' AND table_name LIKE 'a_%a'
),
judged AS (
    SELECT *, count(DISTINCT stage) OVER (PARTITION BY id) AS stages
    FROM sightings WHERE regexp_full_match(id, '[0-9]{12}')
)
SELECT left(id, 8) AS trace_date, count(DISTINCT id) FILTER (stage = 'captured') AS captured,
    count(DISTINCT id) FILTER (stage = 'extracted') AS extracted,
    count(DISTINCT id) FILTER (stage = 'stored') AS stored,
    count(DISTINCT id) FILTER (stage = 'processed') AS processed, count(*) FILTER (stage = 'stored') AS stored_rows,
    coalesce(list_sort(list(DISTINCT id) FILTER (stages < 4)), []) AS incomplete
FROM judged GROUP BY 1
