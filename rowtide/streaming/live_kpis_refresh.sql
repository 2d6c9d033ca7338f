-- with: combined_cleaned_rows
SELECT range_key,
       coalesce(sum(total_cents) FILTER (inside) / 100, 0) AS revenue_usd,
       count(*) FILTER (inside) AS total_orders,
       coalesce(avg(total_cents) FILTER (inside) / 100, 0) AS avg_order_value,
       coalesce(sum(total_cents) FILTER (arrived) / 100, 0) AS delivered_revenue,
       count(*) FILTER (arrived) AS delivered_orders,
       count(DISTINCT customer_id) FILTER (inside) AS buying_customers,
       (SELECT count(*) FROM combined_cleaned_rows WHERE table_name = 'customers')
           AS active_customers,
       coalesce(sum(total_cents) FILTER (NOT inside) / 100, 0) AS prev_revenue,
       count(*) FILTER (NOT inside) AS prev_orders,
       coalesce(avg(total_cents) FILTER (NOT inside) / 100, 0) AS prev_aov
FROM (
    SELECT *, created_at >= start::TIMESTAMP AS inside, inside AND status = 'delivered' AS arrived
    FROM (VALUES
        ('today', '2025-05-07 00:00:00', '2025-05-06 00:00:00'),
        ('7d', '2025-04-30 12:00:00', '2025-04-23 12:00:00'),
        ('30d', '2025-04-07 12:00:00', '2025-03-08 12:00:00'),
        ('all', '1970-01-01 00:00:00', '1970-01-01 00:00:00')
    ) AS ranges(range_key, start, previous_start)
    LEFT JOIN (FROM combined_cleaned_rows WHERE table_name = 'orders')
        ON created_at >= previous_start::TIMESTAMP)
GROUP BY range_key
