-- with: feed_events
SELECT filter_name, table_name,
       ifnull(MAP {'c': 'INSERT', 'r': 'SNAPSHOT', 'u': 'UPDATE', 'd': 'DELETE'}[op], op) AS label,
       count(*) AS event_count, max(msg_ts) AS last_received
FROM feed_events
JOIN (VALUES ('ALL', NULL), ('INSERT', 'c'), ('UPDATE', 'u'), ('DELETE', 'd')) f(filter_name, code)
    ON code IS NULL OR code = op
GROUP BY ALL
