WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings},
per_cell AS (
    SELECT g, field, count(*) AS n, count(*) FILTER (cell IS NULL) AS null_cells,
        count(*) FILTER (cell LIKE '%,%') AS multi_cells, coalesce(max(len(string_split(cell, ','))), 0) AS widest
    FROM cells WHERE field <> 'time_epoch' GROUP BY g, field
)
SELECT g AS trace_id, field, n AS cells, null_cells, multi_cells, widest::INTEGER AS max_tokens,
    count(*) FILTER (token = '') AS empty_tokens, count(value) AS value_tokens,
    count(*) FILTER (token <> '' AND value IS NULL) AS unreadable_tokens
FROM per_cell LEFT JOIN read_tokens USING (g, field) GROUP BY ALL
