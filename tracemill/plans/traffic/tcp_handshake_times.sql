WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
usable AS (FROM typed WHERE time_us + source + destination + src_port + dst_port IS NOT NULL),
requests AS (SELECT DISTINCT trace_id, source, src_port, destination, dst_port, time_us FROM usable WHERE flags & 18 = 2),
firsts AS (SELECT * EXCLUDE (time_us), min(time_us) AS first_syn_us FROM requests GROUP BY ALL),
answered AS (
    SELECT f.*, min(u.time_us) AS answer_us
    FROM firsts f LEFT JOIN (FROM usable WHERE flags & 18 = 18) u
        ON u.trace_id = f.trace_id AND u.source = f.destination AND u.src_port = f.dst_port
        AND u.destination = f.source AND u.dst_port = f.src_port AND u.time_us >= f.first_syn_us
    GROUP BY ALL
)
SELECT trace_id, source, src_port, destination, dst_port, first_syn_us, answer_us, count(*) AS attempts,
    min(answer_us - time_us) AS rtt_us
FROM answered JOIN requests USING (trace_id, source, src_port, destination, dst_port)
WHERE answer_us IS NULL OR time_us <= answer_us GROUP BY ALL
