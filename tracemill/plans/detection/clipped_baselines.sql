WITH RECURSIVE scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
per_minute AS (
    SELECT destination, count(*) AS n FROM typed WHERE destination + time_us IS NOT NULL
    GROUP BY destination, time_us // 60000000
),
clipping AS (
    SELECT destination, list(n) AS counts, 0 AS passes FROM per_minute GROUP BY destination
    UNION ALL
    SELECT destination, [x FOR x IN counts IF (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)]
        AS remaining, passes + 1
    FROM (SELECT *, len(counts) AS n, list_sum(counts) AS total, list_sum([x * x FOR x IN counts]) AS squares FROM clipping)
    WHERE len(remaining) < n
),
final AS (
    SELECT destination, max(len(counts)) AS minutes, max(passes) AS rounds, arg_max(counts, passes) AS remaining
    FROM clipping GROUP BY destination
)
SELECT destination, minutes, len(remaining) AS kept, rounds, list_avg(remaining) AS avg_packets,
    list_stddev_pop(remaining) AS stdev_packets
FROM final
