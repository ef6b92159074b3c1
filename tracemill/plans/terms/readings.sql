-- tokens: every token of every cell. readings: what each distinct text says. field_values: the readable tokens.
cells AS (
    SELECT g, field, cell
    FROM scope UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS('^(time_epoch|frame_len|ip_|tcp_|udp_)')))
),
tokens AS (SELECT g, field, unnest(string_split(cell, ',')) AS token FROM cells),
texts AS (
    SELECT token, trim(token, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS t
    FROM (SELECT DISTINCT token FROM tokens)
),
readings AS (
    SELECT token,
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) + 0.0 END AS number,
        CASE WHEN number = floor(number) AND number BETWEEN 0 AND 2147483647 THEN number::INTEGER END AS whole,
        CASE WHEN regexp_full_match(t, '(0[xX])?[0-9a-fA-F]{1,8}')
            THEN ('0x' || regexp_replace(t, '^0[xX]', ''))::BIGINT END AS word,
        CASE WHEN regexp_full_match(t, '[0-9]{1,3}([.][0-9]{1,3}){3}')
            THEN string_split(t, '.')::BIGINT[] END AS quad,
        CASE WHEN list_max(quad) <= 255
            THEN quad[1] * 16777216 + quad[2] * 65536 + quad[3] * 256 + quad[4] END AS address,
        CASE WHEN regexp_full_match(t, '[0-9]{1,10}([.][0-9]{1,9})?')
            THEN (split_part(t, '.', 1) || left(split_part(t, '.', 2) || '000000', 6))::BIGINT END AS micros
    FROM texts
),
read_tokens AS (
    SELECT g, field, token,
        CASE WHEN field = 'tcp_flags' THEN word::DOUBLE
            WHEN field IN ('ip_src', 'ip_dst') THEN address::DOUBLE ELSE number END AS value
    FROM tokens JOIN readings USING (token)
),
field_values AS (SELECT g, field, value FROM read_tokens WHERE value IS NOT NULL),
measured AS (
    SELECT unnest(['frame_len', 'ip_proto', 'ip_len', 'ip_ttl', 'tcp_dstport', 'tcp_srcport', 'tcp_len',
        'tcp_winsize', 'udp_dstport', 'udp_srcport', 'tcp_flags']) AS field
),
percents AS (SELECT unnest([1, 2, 5, 10, 15, 20, 25, 50, 75, 90, 95, 97, 99]) AS p)
