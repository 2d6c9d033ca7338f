SELECT 'orders_raw' AS raw_table, * FROM orders_raw
UNION ALL BY NAME SELECT 'order_items_raw' AS raw_table, * FROM order_items_raw
UNION ALL BY NAME SELECT 'customers_raw' AS raw_table, * FROM customers_raw
UNION ALL BY NAME SELECT 'products_raw' AS raw_table, * FROM products_raw
