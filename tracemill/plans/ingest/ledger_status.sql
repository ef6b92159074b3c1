WITH recorded AS (
    SELECT table_name[2:-2] AS trace_id, count(*) FILTER (outcome = 'ok') AS oks,
        count(*) FILTER (outcome = 'failed') AS failures,
        first(reason ORDER BY processed_at DESC NULLS LAST, reason DESC NULLS LAST)
            FILTER (outcome = 'failed') AS last_reason
    FROM trace_ledger WHERE table_name LIKE 'a_%a' GROUP BY 1
)
SELECT trace_id, coalesce(n, 0) AS stored_rows, coalesce(oks, 0) AS ok_entries,
    coalesce(failures, 0) AS failed_entries,
    CASE WHEN oks > 0 THEN 'done' WHEN failures > 0 THEN 'failed' ELSE 'pending' END AS state, last_reason
FROM recorded FULL JOIN (SELECT trace_id, count(*) AS n FROM packets GROUP BY 1) USING (trace_id)
