-- The rows of all four dumps as snapshot changes.
SELECT *, 'r' AS _op, TIMESTAMP '2025-04-15' AS _event_ts, 900000000000000 AS _source_lsn
FROM (
    SELECT 'customers' AS table_name, * FROM customers_dump
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM products_dump
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM orders_dump
    UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM order_items_dump)
