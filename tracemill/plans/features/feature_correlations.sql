WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${statistics}, ${features},
matrix AS (
    SELECT g, feature, coalesce(int_value::DOUBLE, double_value) AS value
    FROM features WHERE NOT regexp_matches(feature, '^(percentiles|most_used)_')
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS traces,
    CASE WHEN traces >= 3 AND stddev_pop(a.value + 0 * b.value) >= 1e-9 AND stddev_pop(b.value + 0 * a.value) >= 1e-9
        THEN corr(a.value, b.value) END AS correlation
FROM matrix a JOIN matrix b ON a.g = b.g AND a.feature < b.feature GROUP BY a.feature, b.feature
