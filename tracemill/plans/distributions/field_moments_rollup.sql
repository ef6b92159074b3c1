WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${periods}
SELECT level, period, field, count(value) AS n, coalesce(sum(value), 0) AS total, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS avg_value, var_pop(value) AS var_value, stddev_pop(value) AS stdev_value
FROM (FROM periods, measured) LEFT JOIN field_values USING (g, field) GROUP BY level, period, field
