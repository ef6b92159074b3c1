-- split_lines: the fields of every arrived line. arrived: the good lines as packet rows.
split_lines AS (
    SELECT file_name AS trace_id, line_pos, line_text, string_split(line_text, chr(9)) AS f FROM trace_lines
),
arrived AS (
    SELECT trace_id, f[1] AS time_epoch, f[2] AS frame_len, f[3] AS ip_proto, f[4] AS ip_len, f[5] AS ip_ttl,
        f[6] AS ip_version, f[7] AS tcp_dstport, f[8] AS tcp_srcport, f[9] AS tcp_flags,
        f[10] AS tcp_flags_ack, f[11] AS tcp_flags_cwr, f[12] AS tcp_flags_fin, f[13] AS tcp_flags_ecn,
        f[14] AS tcp_flags_ns, f[15] AS tcp_flags_push, f[16] AS tcp_flags_syn, f[17] AS tcp_flags_urg,
        f[18] AS tcp_len, f[19] AS tcp_winsize, f[20] AS udp_srcport, f[21] AS udp_dstport,
        f[22] AS ip_src, f[23] AS ip_dst
    FROM split_lines WHERE len(f) = 23
)
