WITH ${arrived},
scope AS (
    SELECT trace_id AS g, * FROM arrived
    UNION ALL BY NAME
    SELECT trace_id AS g, * FROM packets WHERE trace_id NOT IN (SELECT trace_id FROM arrived)
),
${readings}, ${statistics}, ${features}
SELECT g AS trace_id, left(g, 8) AS trace_date,
    CASE WHEN g NOT IN (SELECT trace_id FROM arrived) THEN 'kept'
        WHEN g IN (SELECT trace_id FROM packets) THEN 'updated' ELSE 'inserted' END AS action,
    feature, int_value, double_value, array_value
FROM features
