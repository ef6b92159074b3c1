WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
senders AS (SELECT DISTINCT left(trace_id, 8) AS seen, source FROM typed WHERE source IS NOT NULL),
calendar AS (
    SELECT trace_date, lag(trace_date) OVER (ORDER BY trace_date) AS previous
    FROM (SELECT DISTINCT left(trace_id, 8) AS trace_date FROM packets)
),
states AS (
    SELECT trace_date, source, bool_or(seen = trace_date) AS today, bool_or(seen < trace_date) AS earlier,
        coalesce(bool_or(seen = previous), false) AS yesterday
    FROM calendar LEFT JOIN senders ON seen <= trace_date GROUP BY trace_date, source
)
SELECT trace_date, count(*) FILTER (today) AS active, count(*) FILTER (today AND NOT earlier) AS first_seen,
    count(*) FILTER (today AND yesterday) AS retained, count(*) FILTER (today AND earlier AND NOT yesterday) AS returned,
    count(*) FILTER (yesterday AND NOT today) AS lost
FROM states GROUP BY trace_date
