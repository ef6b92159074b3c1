WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${statistics},
pairs AS (
    SELECT g AS trace_id, field, lag(g) OVER (PARTITION BY field ORDER BY g) AS previous_id
    FROM (SELECT DISTINCT g FROM scope), measured QUALIFY previous_id IS NOT NULL
),
shares AS (
    SELECT trace_id, field, value, coalesce(sum(share) FILTER (g = trace_id), 0) AS a,
        coalesce(sum(share) FILTER (g <> trace_id), 0) AS b
    FROM (SELECT *, unnest([trace_id, previous_id]) AS g FROM pairs) JOIN frequencies USING (g, field)
    GROUP BY trace_id, field, value
),
distances AS (
    SELECT trace_id, field, max(abs(lead)) AS ks, sum(abs(a - b)) / 2 AS total_variation,
        sum(coalesce(a * log2(2 * nullif(a, 0) / (a + b)), 0) + coalesce(b * log2(2 * nullif(b, 0) / (a + b)), 0)) / 2
            AS js_bits
    FROM (SELECT *, sum(a - b) OVER (PARTITION BY trace_id, field ORDER BY value) AS lead FROM shares)
    GROUP BY trace_id, field HAVING sum(a) > 0 AND sum(b) > 0
)
SELECT trace_id, field, previous_id, ks, total_variation, js_bits FROM pairs LEFT JOIN distances USING (trace_id, field)
