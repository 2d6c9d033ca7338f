-- with: orders_in_ranges
SELECT filter_name, position, id, status, total_cents / 100 AS amount,
       strftime(o.created_at, '%Y-%m-%d %H:%M:%S.%f') AS created_at
FROM (SELECT *, unnest(['none', 'status', 'day', 'both']) AS filter_name FROM orders_in_ranges) o
WHERE range_key = '30d' AND position <= 40
  AND (filter_name IN ('none', 'day') OR status = 'pending')
  AND (filter_name IN ('none', 'status') OR o.created_at::DATE = DATE '2025-04-30')
