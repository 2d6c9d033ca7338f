-- with: feed_events_with_data
SELECT subscriber,
       CASE WHEN msg_ts < '2025-05-02' THEN 1 WHEN msg_ts < '2025-05-06' THEN 3 ELSE 4 END
           AS after_delivery,
       seq, topic, msg_partition, msg_offset, table_name, op, source_ts_ms, received_ms, latency_ms,
       data
FROM (SELECT *, unnest(['early', 'late']) AS subscriber FROM feed_events_with_data)
WHERE subscriber = 'early' OR msg_ts >= '2025-05-04'
