WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${statistics}, ${features},
verdicts AS (
    SELECT trace_id AS g, min(verdict) AS verdict FROM trace_labels GROUP BY g HAVING count(DISTINCT verdict) = 1
),
matrix AS (
    SELECT feature, verdict, if(verdict IS NULL, NULL, coalesce(int_value::DOUBLE, double_value)) AS value
    FROM features LEFT JOIN verdicts USING (g) WHERE NOT regexp_matches(feature, '^(percentiles|most_used)_')
),
means AS (
    SELECT *, avg(value) OVER (PARTITION BY feature) AS overall, avg(value) OVER (PARTITION BY feature, verdict) AS own
    FROM matrix
),
scores AS (
    SELECT feature, count(value) AS traces,
        CASE WHEN stddev_pop(value) >= 1e-9
            THEN sum((own - overall) ** 2) FILTER (value IS NOT NULL) / sum((value - overall) ** 2) END AS separation
    FROM means GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(separation, 6) DESC NULLS LAST, feature)::INTEGER AS position FROM scores
