-- with: feed_events
SELECT seq, topic, msg_partition, msg_offset, table_name, op, received_ms, latency_ms
FROM feed_events
WHERE msg_ts >= TIMESTAMP '2025-05-05'
