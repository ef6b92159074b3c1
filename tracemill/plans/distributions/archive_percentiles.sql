WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${periods},
ranked AS (
    SELECT level, period, field, value, count(*) OVER (PARTITION BY level, period, field) AS n,
        row_number() OVER (PARTITION BY level, period, field ORDER BY value) AS place
    FROM field_values JOIN measured USING (field) JOIN periods USING (g) WHERE level IN ('month', 'all')
)
SELECT level, period, field, p, n, value FROM ranked, percents WHERE place = (p * n + 99) // 100
