-- with: current_orders
SELECT *, 'log' AS origin FROM current_orders WHERE _source_lsn > 900000000000000
UNION ALL
SELECT *, 900000000000000, 'dump'
FROM orders_dump
WHERE id NOT IN (SELECT id FROM order_changes WHERE _source_lsn > 900000000000000)
