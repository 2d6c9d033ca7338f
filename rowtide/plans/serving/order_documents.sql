-- with: current_orders, current_customers, current_items, current_products
SELECT o.id, status, total_cents, o.created_at, customer_id, c.name AS customer_name, city,
       coalesce(lines, []) AS lines
FROM current_orders o
LEFT JOIN current_customers c ON c.id = customer_id
LEFT JOIN (
    SELECT order_id, list({
        item_id: i.id, product_id: product_id, product_name: name, quantity: quantity,
        price_cents: i.price_cents
    } ORDER BY i.id) AS lines
    FROM current_items i LEFT JOIN current_products p ON p.id = product_id
    GROUP BY order_id
) ON order_id = o.id
