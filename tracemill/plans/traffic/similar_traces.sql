WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
vectors AS (
    SELECT trace_id, protocol, dst_port, count(*) AS n, sqrt(sum(n * n) OVER (PARTITION BY trace_id)) AS norm
    FROM typed WHERE dst_port IS NOT NULL GROUP BY trace_id, protocol, dst_port
),
pairs AS (
    SELECT a.trace_id, b.trace_id AS other_id, sum(a.n * b.n) / any_value(a.norm * b.norm) AS similarity,
        count(*) AS shared_ports
    FROM vectors a JOIN vectors b USING (protocol, dst_port) WHERE a.trace_id <> b.trace_id GROUP BY 1, 2
)
SELECT trace_id,
    row_number() OVER (PARTITION BY trace_id ORDER BY round(similarity, 9) DESC, other_id)::INTEGER AS position,
    other_id, similarity, shared_ports
FROM pairs QUALIFY position <= 5
