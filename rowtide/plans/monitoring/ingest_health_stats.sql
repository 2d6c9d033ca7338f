-- with: feed_events, commit_activity
SELECT (SELECT date_sub('millisecond', max(_source_ts), TIMESTAMP '2025-05-07 12:00:00')
        FROM orders_raw) AS end_to_end_latency_ms,
       count(*) FILTER (msg_ts::DATE = DATE '2025-05-07') AS events_today,
       count(*) AS events_total,
       (SELECT coalesce(sum(commits), 0)::BIGINT FROM commit_activity) AS snapshot_count
FROM feed_events
