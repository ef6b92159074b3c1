WITH timed AS (
    SELECT *, regexp_extract(time_epoch, '^[\t-\r ]*([0-9]{1,10})([.][0-9]{1,9})?[\t-\r ]*\z', 1) AS digits
    FROM packets
),
scope AS (
    SELECT {'trace_id': trace_id, 'minute_sec': digits::BIGINT // 60 * 60} AS g, * FROM timed WHERE digits <> ''
),
${readings}, ${statistics}, ${features}
SELECT g.trace_id, g.minute_sec, feature, int_value, double_value, array_value FROM features
