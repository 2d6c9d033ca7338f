-- with: cleaned_order_rows, cleaned_customer_rows
SELECT city, count(id) AS orders, sum(total_cents) / 100 AS revenue_usd
FROM cleaned_order_rows
JOIN (SELECT id AS customer_id, city FROM cleaned_customer_rows WHERE city IS NOT NULL)
    USING (customer_id)
GROUP BY ALL
