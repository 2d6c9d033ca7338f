-- with: feed_events_with_data
SELECT row_number() OVER (ORDER BY seq DESC)::INT AS position, topic, msg_partition, msg_offset,
       table_name, op, received_ms, latency_ms, data
FROM feed_events_with_data
QUALIFY position <= 50
