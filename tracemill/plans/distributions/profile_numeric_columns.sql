WITH cells AS (
    SELECT l_returnflag AS g, field, value + 0.0 AS value
    FROM lineitem UNPIVOT INCLUDE NULLS (value FOR field IN (l_quantity, l_extendedprice, l_discount, l_tax))
),
field_values AS (FROM cells WHERE isfinite(value)),
percents AS (SELECT unnest([1, 2, 5, 10, 15, 20, 25, 50, 75, 90, 95, 97, 99]) AS p),
${statistics}
SELECT c.g AS l_returnflag, c.field, coalesce(s.n, 0) AS n, coalesce(k, 0) AS num_distinct, min_value, max_value,
    avg_value, var_value, stdev_value, percentiles, entropy, most_used, top_n / s.n AS frac_most_used
FROM (SELECT DISTINCT g, field FROM cells) c
LEFT JOIN statistics s ON s.g IS NOT DISTINCT FROM c.g AND s.field = c.field
