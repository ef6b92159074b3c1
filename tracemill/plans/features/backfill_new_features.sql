WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed}, ${statistics}, ${features}, ${layout},
extended AS (
    SELECT features.*, place FROM features JOIN feature_columns ON feature = split_part(definition, ' ', 1)
    UNION ALL BY NAME
    SELECT g, 118 AS place, 'frac_tcp_flags_rst' AS feature, (
        SELECT count(*) FROM tokens t JOIN readings USING (token) WHERE t.g = f.g AND field = 'tcp_flags' AND word & 4 = 4
    ) / nullif(int_value, 0) AS double_value
    FROM features f WHERE feature = 'num_tcp_pkts'
    UNION ALL BY NAME
    SELECT trace_id AS g, 119 AS place, 'num_host_pairs' AS feature,
        count(DISTINCT source || '>' || destination) AS int_value
    FROM typed GROUP BY trace_id
)
SELECT g AS trace_id, left(g, 8) AS trace_date, place::INTEGER AS position, feature, int_value, double_value, array_value
FROM extended
