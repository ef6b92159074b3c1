WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
gaps AS (
    SELECT trace_id, time_us - lag(time_us) OVER (PARTITION BY trace_id ORDER BY time_us) AS gap FROM typed
),
profiles AS (
    SELECT trace_id, count(gap) AS gaps, min(gap) AS min_us, max(gap) AS max_us, avg(gap) AS avg_us,
        stddev_pop(gap) AS stdev_us, list(gap ORDER BY gap NULLS LAST) AS ascending
    FROM gaps GROUP BY trace_id
)
SELECT * EXCLUDE (ascending),
    if(gaps > 0, [ascending[(p * gaps + 99) // 100] FOR p IN [1, 2, 5, 10, 15, 20, 25, 50, 75, 90, 95, 97, 99]], NULL)
        AS percentiles_us
FROM profiles
