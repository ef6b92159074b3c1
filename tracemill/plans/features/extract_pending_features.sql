WITH scope AS (
    SELECT trace_id AS g, * FROM packets
    WHERE 'a' || trace_id || 'a' NOT IN (SELECT table_name FROM trace_ledger WHERE outcome = 'ok')
),
${readings}, ${statistics}, ${features}
SELECT g AS trace_id, left(g, 8) AS trace_date, feature, int_value, double_value, array_value FROM features
