-- with: feed_events
SELECT table_name, time_bucket(INTERVAL 5 MINUTE, msg_ts) - to_minutes(earlier) AS window_start,
       count(*) AS event_count, avg(latency_ms) AS avg_latency_ms,
       max(latency_ms) AS max_latency_ms, count(*) FILTER (latency_ms > 10000) AS slow_events
FROM (SELECT *, unnest([0, 5]) AS earlier FROM feed_events)
GROUP BY ALL
