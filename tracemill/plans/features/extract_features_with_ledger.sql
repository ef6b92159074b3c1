WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${statistics}, ${features}, ${prepared_days},
traces AS (
    SELECT g, left(g, 8) IN (FROM prepared_days) AS ok, max(double_value) FILTER (feature = 'vol') AS vol,
        max(int_value) FILTER (feature = 'num_pkts') AS num_pkts
    FROM features GROUP BY g
)
SELECT g AS trace_id, 'a' || g || 'a' AS table_name, if(ok, 'ok', 'failed') AS outcome,
    if(ok, NULL, 'day ' || left(g, 8) || ' is not prepared') AS reason, ok::BIGINT AS feature_rows,
    if(ok, vol, NULL) AS vol, if(ok, num_pkts, NULL)::INTEGER AS num_pkts
FROM traces
