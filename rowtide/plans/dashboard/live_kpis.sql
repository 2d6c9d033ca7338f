-- with: dashboard_ranges, cleaned_order_rows, cleaned_customer_rows
SELECT range_key,
       coalesce(sum(total_cents) FILTER (inside) / 100, 0) AS revenue_usd,
       count(*) FILTER (inside) AS total_orders,
       coalesce(avg(total_cents) FILTER (inside) / 100, 0) AS avg_order_value,
       coalesce(sum(total_cents) FILTER (arrived) / 100, 0) AS delivered_revenue,
       count(*) FILTER (arrived) AS delivered_orders,
       count(DISTINCT customer_id) FILTER (inside) AS buying_customers,
       (SELECT count(*) FROM cleaned_customer_rows) AS active_customers,
       coalesce(sum(total_cents) FILTER (NOT inside) / 100, 0) AS prev_revenue,
       count(*) FILTER (NOT inside) AS prev_orders,
       coalesce(avg(total_cents) FILTER (NOT inside) / 100, 0) AS prev_aov
FROM (
    SELECT *, created_at >= start AS inside, inside AND status = 'delivered' AS arrived
    FROM dashboard_ranges LEFT JOIN cleaned_order_rows ON created_at >= previous_start)
GROUP BY range_key
