-- scanners, syn_floods, ping_floods: the alarms of the rule-based detectors. Needs typed.
tried AS (
    SELECT DISTINCT trace_id, source, destination, dst_port FROM typed
    WHERE flags & 18 = 2 AND source + destination + dst_port IS NOT NULL
),
judged AS (
    SELECT *, NOT EXISTS (
        FROM typed a WHERE a.flags & 18 = 18 AND a.trace_id = t.trace_id AND a.source = t.destination
            AND a.src_port = t.dst_port AND a.destination = t.source
    ) AS silent
    FROM tried t
),
scanners AS (
    SELECT trace_id, source, count(*) AS targets, count(*) FILTER (silent) AS unanswered,
        count(DISTINCT destination) FILTER (silent) AS hosts, count(DISTINCT dst_port) FILTER (silent) AS ports,
        if(hosts >= ports, 'net_scan', 'port_scan') AS kind
    FROM judged GROUP BY trace_id, source HAVING unanswered >= 15 AND 2 * unanswered >= targets
),
usable AS (
    SELECT *, time_us // 60000000 * 60 AS minute_sec, flags & 18 = 2 AS opening, if(opening, dst_port, NULL) AS port,
        if(protocol = 1, source, NULL) AS pinger
    FROM typed WHERE time_us + source + destination + protocol IS NOT NULL
),
syn_floods AS (
    SELECT trace_id, minute_sec, destination, count(*) AS packets, count(*) FILTER (opening) AS opening_packets,
        count(DISTINCT source) FILTER (opening) AS sources, first(port ORDER BY uses DESC, port DESC) AS top_port
    FROM (SELECT *, count(port) OVER (PARTITION BY trace_id, minute_sec, destination, port) AS uses FROM usable)
    WHERE flags IS NOT NULL
    GROUP BY trace_id, minute_sec, destination HAVING sources >= 15 AND 5 * opening_packets >= 4 * count(*)
),
ping_floods AS (
    SELECT trace_id, minute_sec, destination, count(*) AS packets, count(pinger) AS icmp_packets,
        coalesce(sum(size) FILTER (protocol = 1), 0)::BIGINT AS icmp_bytes, count(DISTINCT pinger) AS sources,
        first(pinger ORDER BY uses DESC, pinger DESC) AS top_source
    FROM (SELECT *, count(pinger) OVER (PARTITION BY trace_id, minute_sec, destination, pinger) AS uses FROM usable)
    GROUP BY trace_id, minute_sec, destination HAVING icmp_packets >= 15 AND 5 * icmp_packets >= 4 * count(*)
)
