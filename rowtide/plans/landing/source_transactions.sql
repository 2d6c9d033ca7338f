-- with: opened_envelopes
SELECT tx_id, count(*) AS changes, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       list_sort(list(DISTINCT split_part(topic, '.', -1))) AS table_names,
       min(source_lsn) AS first_lsn, max(source_lsn) AS last_lsn,
       date_sub('millisecond', min(arrival), max(arrival)) AS spread_ms
FROM (
    SELECT tx_id, topic, source_lsn, op, id, min(msg_ts) AS arrival
    FROM opened_envelopes
    WHERE tx_id IS NOT NULL AND source_lsn IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL
