-- prepared_days: the days that have a raw capture.
prepared_days AS (
    SELECT DISTINCT left(parts[-1], 8) AS trace_date
    FROM (SELECT string_split(file_path, '/') AS parts FROM file_listing)
    WHERE parts[-2] = 'unzipped' AND regexp_matches(parts[-1], '^[0-9]{8}')
)
