WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings},
words AS (SELECT g, word, count(*) AS n FROM tokens JOIN readings USING (token)
    WHERE field = 'tcp_flags' AND word IS NOT NULL GROUP BY g, word)
SELECT g AS trace_id, word,
    coalesce(array_to_string(list_filter(['fin', 'syn', 'rst', 'push', 'ack', 'urg', 'ecn', 'cwr', 'ns'],
        lambda name, i: (word >> (i - 1)) % 2 = 1), '+'), '') AS flag_names,
    n, n / sum(n) OVER (PARTITION BY g) AS share
FROM words
