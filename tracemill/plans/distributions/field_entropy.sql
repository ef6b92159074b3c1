WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${statistics}
SELECT g AS trace_id, field, coalesce(n, 0) AS n, coalesce(k, 0) AS k, bits AS entropy_bits, entropy
FROM (SELECT DISTINCT g, field FROM cells WHERE field IN (FROM measured) OR field IN ('ip_src', 'ip_dst'))
LEFT JOIN statistics USING (g, field)
