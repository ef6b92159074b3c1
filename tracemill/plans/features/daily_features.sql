WITH scope AS (SELECT left(trace_id, 8) AS g, * FROM packets), ${readings}, ${statistics}, ${features}
SELECT g AS trace_date, traces, feature, int_value, double_value, array_value
FROM features JOIN (SELECT g, count(DISTINCT trace_id) AS traces FROM scope GROUP BY g) USING (g)
