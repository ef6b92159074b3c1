-- updated: the archive once each file with a good line has added or replaced its trace. Needs arrived.
updated AS (FROM arrived UNION ALL BY NAME FROM packets WHERE trace_id NOT IN (SELECT trace_id FROM arrived))
