WITH stale AS (
    SELECT trace_id, epoch_us(max(loaded_at)) AS loaded_us, epoch_us(max(processed_at)) AS extracted_us
    FROM load_ledger l JOIN trace_ledger t ON table_name = 'a' || trace_id || 'a'
    WHERE l.outcome = 'ok' AND t.outcome = 'ok'
    GROUP BY trace_id HAVING max(loaded_at) > coalesce(max(processed_at), '-infinity')
),
scope AS (SELECT trace_id AS g, * FROM packets SEMI JOIN stale USING (trace_id)),
${readings}, ${statistics}, ${features}
SELECT trace_id, left(g, 8) AS trace_date, loaded_us, extracted_us, feature, int_value, double_value, array_value
FROM features JOIN stale ON g = trace_id
