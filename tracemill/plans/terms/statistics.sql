-- statistics: the profile of each group and field. Needs field_values and percents.
frequencies AS (
    SELECT g, field, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY g, field) AS share
    FROM field_values GROUP BY g, field, value
),
ranked_values AS (
    SELECT *, row_number() OVER (PARTITION BY g, field ORDER BY value) AS place,
        count(*) OVER (PARTITION BY g, field) AS n
    FROM field_values
),
percentile_values AS (
    SELECT g, field, p, n, value FROM ranked_values, percents WHERE place = (p * n + 99) // 100
),
statistics AS (
    SELECT m.*, f.* EXCLUDE (g, field), q.percentiles
    FROM (
        SELECT g, field, count(*) AS n, sum(value) AS total, min(value) AS min_value, max(value) AS max_value,
            avg(value) AS avg_value, var_pop(value) AS var_value, stddev_pop(value) AS stdev_value
        FROM field_values GROUP BY g, field
    ) m
    JOIN (
        SELECT g, field, count(*) AS k, 0 - sum(share * log2(share)) AS bits,
            bits / nullif(log2(k), 0) AS entropy, max(n) AS top_n,
            first(value ORDER BY n DESC, value DESC) AS most_used
        FROM frequencies GROUP BY g, field
    ) f ON f.g IS NOT DISTINCT FROM m.g AND f.field = m.field
    JOIN (
        SELECT g, field, list(value ORDER BY p) AS percentiles FROM percentile_values GROUP BY g, field
    ) q ON q.g IS NOT DISTINCT FROM m.g AND q.field = m.field
)
