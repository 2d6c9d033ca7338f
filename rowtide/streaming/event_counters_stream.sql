-- with: feed_events
SELECT msg_ts::DATE AS day, count(*) OVER (PARTITION BY day) AS events_today, seq AS events_total,
       received_ms AS last_event_ms, latency_ms AS last_latency_ms
FROM feed_events
QUALIFY seq = max(seq) OVER (PARTITION BY day)
