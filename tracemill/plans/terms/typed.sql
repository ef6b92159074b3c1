-- typed: the properties of each packet. Needs readings.
with_protocol AS (
    SELECT scope.*, whole AS protocol FROM scope LEFT JOIN readings ON token = string_split(ip_proto, ',')[1]
),
typed AS (
    SELECT trace_id, t.micros AS time_us, z.whole AS size, protocol, s.address AS source,
        d.address AS destination, sp.whole AS src_port, dp.whole AS dst_port, f.word AS flags
    FROM with_protocol
    LEFT JOIN readings t ON t.token = time_epoch
    LEFT JOIN readings z ON z.token = frame_len
    LEFT JOIN readings s ON s.token = string_split(ip_src, ',')[1]
    LEFT JOIN readings d ON d.token = string_split(ip_dst, ',')[1]
    LEFT JOIN readings sp
        ON sp.token = string_split(CASE protocol WHEN 6 THEN tcp_srcport WHEN 17 THEN udp_srcport END, ',')[1]
    LEFT JOIN readings dp
        ON dp.token = string_split(CASE protocol WHEN 6 THEN tcp_dstport WHEN 17 THEN udp_dstport END, ',')[1]
    LEFT JOIN readings f ON f.token = string_split(CASE protocol WHEN 6 THEN tcp_flags END, ',')[1]
)
