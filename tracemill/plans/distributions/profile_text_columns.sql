WITH counts AS (
    SELECT ts::DATE AS event_date, field, value, nullif(count(value), 0) AS copies
    FROM (SELECT ts, event_type, props FROM events) UNPIVOT INCLUDE NULLS (value FOR field IN (event_type, props))
    GROUP BY ALL
),
shares AS (SELECT *, copies / sum(copies) OVER (PARTITION BY event_date, field) AS share FROM counts)
SELECT event_date, field, coalesce(sum(copies), 0)::BIGINT AS n, count(copies) AS num_distinct,
    if(num_distinct > 1, -sum(share * log2(share)) / log2(greatest(num_distinct, 2)), NULL) AS entropy,
    first(value ORDER BY copies DESC NULLS LAST, value DESC) AS most_used, max(share) AS frac_most_used
FROM shares GROUP BY event_date, field
