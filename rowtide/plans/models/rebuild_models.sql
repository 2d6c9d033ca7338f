-- with: cleaned_orders, cleaned_customers, daily_revenue, order_funnel, customer_ltv
-- with: revenue_by_city, top_products
-- with: current_orders, current_customers, current_items, current_products
WITH known AS (
    SELECT o.*, city FROM current_orders o JOIN current_customers c ON c.id = o.customer_id
)
SELECT 'ignore' AS deletes, 'orders' AS model, count(*) AS row_count, sum(total_usd) AS amount_usd
FROM cleaned_orders
UNION ALL SELECT 'ignore', 'customers', count(*), NULL FROM cleaned_customers
UNION ALL SELECT 'ignore', 'daily_revenue', count(*), sum(revenue_usd) FROM daily_revenue
UNION ALL SELECT 'ignore', 'order_funnel', count(*), sum(revenue_usd) FROM order_funnel
UNION ALL SELECT 'ignore', 'customer_ltv', count(*), sum(lifetime_value_usd) FROM customer_ltv
UNION ALL SELECT 'ignore', 'revenue_by_city', count(*), sum(revenue_usd) FROM revenue_by_city
UNION ALL SELECT 'ignore', 'top_products', count(*), sum(revenue_usd) FROM top_products
UNION ALL SELECT 'apply', 'orders', count(*), sum(total_cents) / 100 FROM current_orders
UNION ALL SELECT 'apply', 'customers', count(*), NULL FROM current_customers
UNION ALL
SELECT 'apply', 'daily_revenue', count(DISTINCT [created_at::DATE]), sum(total_cents) / 100
FROM current_orders
UNION ALL
SELECT 'apply', 'order_funnel', count(DISTINCT [status]), sum(total_cents) / 100 FROM current_orders
UNION ALL
SELECT 'apply', 'customer_ltv', count(DISTINCT customer_id), sum(total_cents) / 100
FROM known WHERE status = 'delivered'
UNION ALL
SELECT 'apply', 'revenue_by_city', count(DISTINCT city), sum(total_cents) / 100
FROM known WHERE city IS NOT NULL
UNION ALL
SELECT 'apply', 'top_products', count(DISTINCT product_id),
       sum(quantity::HUGEINT * price_cents) / 100
FROM current_items WHERE product_id IN (SELECT id FROM current_products)
