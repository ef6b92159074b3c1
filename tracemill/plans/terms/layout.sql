-- feature_columns: the name and type of each feature, and its place in the schema.
layout AS (
    SELECT ['vol double', 'num_pkts int']
        || flatten([
            ['min_' || f || ' double', 'max_' || f || ' double', 'avg_' || f || ' double',
                'var_' || f || ' double', 'stdev_' || f || ' double', 'percentiles_' || f || ' array<double>',
                'entropy_' || f || ' double']
            FOR f IN ['frame_len', 'ip_proto', 'ip_len', 'ip_ttl', 'tcp_dstport', 'tcp_srcport', 'tcp_len',
                'tcp_winsize', 'udp_dstport', 'udp_srcport', 'tcp_flags']])
        || ['frac_ipv4 double', 'frac_ipv6 double']
        || ['num_' || f || ' int'
            FOR f IN ['ip_proto', 'tcp_dstport', 'tcp_srcport', 'udp_dstport', 'udp_srcport', 'ip_src', 'ip_dst',
                'tcp_flags']]
        || flatten([
            ['most_used_' || f || if(f LIKE '%port', ' int', ' bigint'), 'frac_most_used_' || f || ' double']
            FOR f IN ['tcp_dstport', 'tcp_srcport', 'udp_dstport', 'udp_srcport', 'ip_src', 'ip_dst']])
        || ['frac_tcp_flags_' || f || ' double' FOR f IN ['ack', 'cwr', 'fin', 'ecn', 'ns', 'push', 'syn', 'urg']]
        || flatten([
            ['num_' || f || '_pkts int', 'frac_' || f || '_pkts double'] FOR f IN ['icmp', 'tcp', 'udp', 'gre']])
        AS definitions
),
feature_columns AS (SELECT unnest(definitions) AS definition, generate_subscripts(definitions, 1) AS place FROM layout)
