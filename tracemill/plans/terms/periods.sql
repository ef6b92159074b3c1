-- periods: the four periods that each trace belongs to.
periods AS (
    SELECT g, unnest(['trace', 'day', 'month', 'all']) AS level, unnest([g, left(g, 8), left(g, 6), 'all']) AS period
    FROM (SELECT DISTINCT g FROM scope)
)
