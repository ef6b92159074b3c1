WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${statistics}, ${features},
baselines AS (
    SELECT g AS trace_id, feature, double_value AS value, (count(double_value) OVER w)::INTEGER AS baseline_n,
        if(baseline_n >= 7, avg(double_value) OVER w, NULL) AS baseline_avg,
        if(baseline_n >= 7, stddev_pop(double_value) OVER w, NULL) AS baseline_stdev
    FROM features WHERE regexp_matches(feature, '^(entropy|frac)_')
    WINDOW w AS (PARTITION BY feature ORDER BY g ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, if(baseline_stdev >= 1e-9, (value - baseline_avg) / baseline_stdev, NULL) AS z,
    coalesce(abs(round(z, 6)) > 3, false) AS alert
FROM baselines
