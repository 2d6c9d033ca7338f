-- with: cleaned_order_rows, cleaned_customer_rows
SELECT id, name, email, city, total_orders, lifetime_value_usd, avg_order_value, last_order_at
FROM cleaned_customer_rows
JOIN (
    SELECT customer_id, count(id) AS total_orders, sum(total_cents) / 100 AS lifetime_value_usd,
           avg(total_cents) / 100 AS avg_order_value, max(created_at) AS last_order_at
    FROM cleaned_order_rows
    WHERE status = 'delivered'
    GROUP BY ALL
) ON customer_id = id
