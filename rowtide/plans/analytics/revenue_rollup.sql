-- with: current_orders, current_customers, current_items, current_products
SELECT grouping(month, category, city)::INT AS rollup_level, month, category, city,
       count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price_cents), 0)::BIGINT AS revenue_cents
FROM (
    SELECT i.*, date_trunc('month', o.created_at)::DATE AS month, category, city
    FROM current_items i
    JOIN current_orders o ON o.id = order_id
    LEFT JOIN current_products p ON p.id = product_id
    LEFT JOIN current_customers c ON c.id = customer_id)
GROUP BY CUBE (month, category, city)
HAVING count(*) > 0
