WITH RECURSIVE scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
steps AS MATERIALIZED (SELECT DISTINCT trace_id, source, destination FROM typed WHERE source + destination IS NOT NULL),
attackers AS (
    SELECT trace_id, q[1] * 16777216 + q[2] * 65536 + q[3] * 256 + q[4] AS source
    FROM (
        SELECT trace_id, try_cast(regexp_extract_all(src_ip, '[0-9]+') AS BIGINT[]) AS q FROM anomaly_labels
        WHERE regexp_full_match(src_ip, '[\t-\r ]*[0-9]{1,3}([.][0-9]{1,3}){3}[\t-\r ]*')
    )
    WHERE list_max(q) <= 255
),
reached(trace_id, address, hops, attacker) USING KEY (trace_id, address) AS (
    SELECT DISTINCT trace_id, source, 0, source FROM attackers SEMI JOIN steps USING (trace_id, source)
    UNION ALL
    SELECT s.trace_id, s.destination, r.hops + 1, min(r.attacker)
    FROM reached r JOIN steps s ON s.trace_id = r.trace_id AND s.source = r.address
    ANTI JOIN recurring.reached known ON known.trace_id = s.trace_id AND known.address = s.destination
    GROUP BY ALL
)
SELECT * FROM reached
