-- with: daily_revenue, cleaned_customer_rows
SELECT date, order_count, revenue_usd,
       (SELECT count(*) FROM cleaned_order_rows o JOIN orders_raw r ON r.id = o.id
        WHERE o.created_at::DATE = date) AS raw_changes,
       (SELECT count(DISTINCT city)
        FROM cleaned_order_rows o JOIN cleaned_customer_rows c ON c.id = o.customer_id
        WHERE o.created_at::DATE = date) AS cities
FROM daily_revenue
WHERE date IS NOT NULL
