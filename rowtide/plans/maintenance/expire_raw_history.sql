-- with: order_changes
SELECT * FROM orders_raw WHERE _source_ts >= '2025-04-01'
UNION ALL
SELECT * EXCLUDE (recency)
FROM order_changes
WHERE _source_ts < '2025-04-01'
QUALIFY recency = min(recency) OVER (PARTITION BY id)
