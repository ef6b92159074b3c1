WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}
SELECT g AS trace_id, field, value, count(*) AS n, n / sum(n) OVER (PARTITION BY g, field) AS share,
    sum(n) OVER (PARTITION BY g, field ORDER BY value) / sum(n) OVER (PARTITION BY g, field) AS cum_share
FROM field_values JOIN measured USING (field) GROUP BY g, field, value
