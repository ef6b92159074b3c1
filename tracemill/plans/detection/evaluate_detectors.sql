WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed}, ${alarms}, ${hits},
raised AS MATERIALIZED (
    SELECT 'scan_sources' AS detector, trace_id, source FROM scanners
    UNION ALL BY NAME SELECT 'syn_flood_targets' AS detector, trace_id, destination, minute_sec FROM syn_floods
    UNION ALL BY NAME SELECT 'ping_flood_targets' AS detector, trace_id, destination, minute_sec FROM ping_floods
),
labelled AS MATERIALIZED (FROM hits JOIN attacks USING (label_id, trace_id)),
matches AS (
    SELECT detector, attack, count(DISTINCT a) AS matched_alarms, count(DISTINCT (label_id, trace_id)) AS found_labels
    FROM raised a JOIN labelled p USING (trace_id)
    WHERE if(detector = 'ping_flood_targets', protocol = 1, flags & 18 = 2)
        AND (a.source = p.source OR a.destination = p.destination AND minute_sec = time_us // 60000000 * 60)
    GROUP BY detector, attack
),
counted AS (
    SELECT detector, attack, (SELECT count(*) FROM raised WHERE raised.detector = d.detector) AS alarms,
        coalesce(matched_alarms, 0) AS matched_alarms,
        (SELECT count(DISTINCT (label_id, trace_id)) FROM labelled WHERE labelled.attack = k.attack) AS labels,
        coalesce(found_labels, 0) AS found_labels
    FROM (VALUES ('scan_sources'), ('syn_flood_targets'), ('ping_flood_targets')) d(detector)
    CROSS JOIN (VALUES ('syn_flood'), ('port_scan'), ('net_scan'), ('udp_reflection'), ('ping_flood')) k(attack)
    LEFT JOIN matches USING (detector, attack)
)
SELECT *, matched_alarms / nullif(alarms, 0) AS precision, found_labels / nullif(labels, 0) AS recall FROM counted
