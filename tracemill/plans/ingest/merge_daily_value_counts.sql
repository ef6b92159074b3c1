WITH ${arrived},
scope AS (
    SELECT left(trace_id, 8) AS g, * FROM packets
    UNION ALL BY NAME
    SELECT left(trace_id, 8) AS g, * FROM arrived WHERE trace_id NOT IN (SELECT trace_id FROM packets)
),
${readings}
SELECT g AS trace_date, field, value, count(*) AS n FROM field_values JOIN measured USING (field) GROUP BY ALL
