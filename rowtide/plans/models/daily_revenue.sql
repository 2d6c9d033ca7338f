-- with: cleaned_order_rows
SELECT created_at::DATE AS date, count(*) AS order_count, sum(total_cents) / 100 AS revenue_usd,
       avg(total_cents) / 100 AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (status = 'delivered') AS delivered_orders
FROM cleaned_order_rows
GROUP BY ALL
