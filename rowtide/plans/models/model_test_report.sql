-- with: cleaned_orders, cleaned_customers, daily_revenue, order_funnel
-- with: customer_ltv, revenue_by_city, top_products
SELECT model, column_name, test, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    UNPIVOT (
        SELECT 'orders' AS model, 'id' AS column_name, count(*) - count(id) AS not_null,
               count(id) - count(DISTINCT id) AS "unique",
               NULL::BIGINT AS relationships
        FROM cleaned_orders
        UNION ALL
        SELECT 'orders', 'customer_id', NULL, NULL, count(customer_id)
        FROM cleaned_orders o ANTI JOIN cleaned_customers c ON c.id = o.customer_id
        UNION ALL
        SELECT 'customers', 'id', count(*) - count(id), count(id) - count(DISTINCT id), NULL
        FROM cleaned_customers
        UNION ALL
        SELECT 'daily_revenue', 'date', count(*) - count(date),
               count(date) - count(DISTINCT date), NULL
        FROM daily_revenue
        UNION ALL
        SELECT 'order_funnel', 'status', count(*) - count(status),
               count(status) - count(DISTINCT status), NULL
        FROM order_funnel
        UNION ALL
        SELECT 'customer_ltv', 'id', count(*) - count(id), NULL, NULL
        FROM customer_ltv
        UNION ALL
        SELECT 'revenue_by_city', 'city', count(*) - count(city),
               count(city) - count(DISTINCT city), NULL
        FROM revenue_by_city
        UNION ALL
        SELECT 'top_products', 'product_id', count(*) - count(product_id),
               count(product_id) - count(DISTINCT product_id), NULL
        FROM top_products
    ) ON not_null, "unique", relationships INTO NAME test VALUE failures)
