WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${statistics}, ${features},
matrix AS (
    SELECT g, feature, coalesce(int_value::DOUBLE, double_value) AS value
    FROM features WHERE NOT starts_with(feature, 'percentiles_')
    UNION ALL
    SELECT g, replace(feature, 'percentiles', printf('p%02d', p)), array_value[i]
    FROM features, (SELECT p, row_number() OVER (ORDER BY p) AS i FROM percents)
    WHERE starts_with(feature, 'percentiles_')
)
SELECT g AS trace_id, feature, value,
    if(stddev_pop(value) OVER w >= 1e-9, (value - avg(value) OVER w) / stddev_pop(value) OVER w, NULL) AS z
FROM matrix WINDOW w AS (PARTITION BY feature)
