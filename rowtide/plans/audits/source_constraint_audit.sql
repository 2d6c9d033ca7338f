-- with: current_orders, current_customers, current_items, current_products
WITH verdicts AS (
    SELECT 'customers' AS table_name, id, unnest([
        ('not_null', 'name', name IS NULL),
        ('not_null', 'email', email IS NULL),
        ('unique', 'email', uses > 1)]) AS verdict
    FROM (SELECT *, count(email) OVER (PARTITION BY email) AS uses FROM current_customers)
    UNION ALL
    SELECT 'products', id, unnest([
        ('not_null', 'sku', sku IS NULL),
        ('not_null', 'name', name IS NULL),
        ('not_null', 'price_cents', price_cents IS NULL),
        ('unique', 'sku', uses > 1)])
    FROM (SELECT *, count(sku) OVER (PARTITION BY sku) AS uses FROM current_products)
    UNION ALL
    SELECT 'orders', o.id, unnest([
        ('not_null', 'total_cents', total_cents IS NULL),
        ('foreign_key', 'customer_id', customer_id IS NOT NULL AND c.id IS NULL)])
    FROM current_orders o LEFT JOIN current_customers c ON c.id = customer_id
    UNION ALL
    SELECT 'order_items', i.id, unnest([
        ('not_null', 'quantity', quantity IS NULL),
        ('not_null', 'price_cents', i.price_cents IS NULL),
        ('foreign_key', 'order_id', order_id IS NOT NULL AND o.id IS NULL),
        ('foreign_key', 'product_id', product_id IS NOT NULL AND p.id IS NULL)])
    FROM current_items i
    LEFT JOIN current_orders o ON o.id = order_id
    LEFT JOIN current_products p ON p.id = product_id
)
SELECT table_name, verdict[1] AS rule, verdict[2] AS column_name, id FROM verdicts WHERE verdict[3]
