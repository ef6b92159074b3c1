WITH scope AS (SELECT trace_id AS g, * FROM packets), ${readings}, ${typed}, ${alarms}
FROM ping_floods
