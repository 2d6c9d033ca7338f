-- with: feed_events_with_data
SELECT topic, msg_partition, msg_offset, table_name, op, source_ts_ms, received_ms, latency_ms,
       data_members, data
FROM feed_events_with_data
