-- with: model_test_report
WITH failed AS (SELECT * FROM model_test_report WHERE status = 'fail'),
skipped AS (
    SELECT unnest(['daily_revenue', 'order_funnel']) AS model
    WHERE EXISTS (FROM failed WHERE model = 'orders' AND column_name = 'id')
    UNION ALL
    SELECT unnest(['customer_ltv', 'revenue_by_city'])
    WHERE EXISTS (FROM failed WHERE model IN ('orders', 'customers'))
),
steps AS (
    SELECT model, model AS name, 'model' AS kind, 'success' AS status, row_count
    FROM (
        SELECT 'orders' AS model, count(*) AS row_count FROM cleaned_orders
        UNION ALL SELECT 'customers', count(*) FROM cleaned_customers
        UNION ALL SELECT 'daily_revenue', count(*) FROM daily_revenue
        UNION ALL SELECT 'order_funnel', count(*) FROM order_funnel
        UNION ALL SELECT 'customer_ltv', count(*) FROM customer_ltv
        UNION ALL SELECT 'revenue_by_city', count(*) FROM revenue_by_city
        UNION ALL SELECT 'top_products', count(*) FROM top_products)
    UNION ALL
    SELECT model, concat_ws('_', test, model, column_name), 'test', status, failures
    FROM model_test_report
),
outcomes AS (
    SELECT name, kind, if(model IN (FROM skipped), 'skipped', status) AS status,
           if(model IN (FROM skipped), NULL, row_count) AS row_count
    FROM steps
)
SELECT *, if(bool_or(status = 'fail') OVER (), 'error', 'success') AS build_status FROM outcomes
