WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
details AS (
    SELECT trace_id, octave, count(*) AS packets, min(time_us) AS first_us,
        count(*) - 2 * count(*) FILTER (time_us % (2 << octave) < (1 << octave)) AS detail
    FROM typed, range(17, 25) octaves(octave)
    WHERE time_us IS NOT NULL
    GROUP BY trace_id, octave, time_us // (2 << octave)
),
placed AS (
    SELECT *, sum(packets) OVER (PARTITION BY trace_id, octave) AS total,
        sum(packets) OVER (PARTITION BY trace_id, octave ORDER BY first_us) AS so_far
    FROM details
),
energies AS (
    SELECT trace_id, octave, sum(packets) AS packets,
        sum(detail * detail) FILTER (inside) / sum(packets) FILTER (inside) AS dispersion
    FROM (SELECT *, 100 * (so_far - packets) > total AND 100 * so_far < 99 * total AS inside FROM placed)
    GROUP BY trace_id, octave
)
SELECT trace_id, max(packets)::BIGINT AS packets, arg_min_null(dispersion, octave) AS fine_dispersion,
    arg_max_null(dispersion, octave) AS coarse_dispersion,
    if(count(*) FILTER (dispersion > 0) > 1, (1 + regr_slope(log2(nullif(dispersion, 0)), octave)) / 2, NULL) AS hurst
FROM energies GROUP BY trace_id
