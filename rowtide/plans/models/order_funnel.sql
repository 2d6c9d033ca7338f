-- with: cleaned_order_rows
SELECT status, count(*) AS order_count, sum(total_cents) / 100 AS revenue_usd,
       ifnull(list_position(['pending', 'processing', 'shipped', 'delivered'], status), 5) AS stage
FROM cleaned_order_rows
GROUP BY status
