WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed},
datagrams AS (FROM typed WHERE protocol = 17 AND source + destination + src_port + dst_port IS NOT NULL),
services(src_port, service) AS (
    VALUES (19, 'chargen'), (53, 'dns'), (123, 'ntp'), (161, 'snmp'), (389, 'cldap'), (1900, 'ssdp'),
        (11211, 'memcached')
)
SELECT trace_id, destination AS victim, service, count(DISTINCT source) AS reflectors, count(*) AS packets,
    coalesce(sum(size), 0)::BIGINT AS bytes, min(time_us) AS first_us, max(time_us) AS last_us
FROM datagrams reply JOIN services USING (src_port)
WHERE NOT EXISTS (
    FROM datagrams request WHERE request.trace_id = reply.trace_id AND request.source = reply.destination
        AND request.destination = reply.source AND request.dst_port = reply.src_port
)
GROUP BY trace_id, destination, service HAVING reflectors >= 15
