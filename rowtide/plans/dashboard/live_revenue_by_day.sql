-- with: orders_in_ranges
SELECT range_key, strftime(created_at, '%Y-%m-%d') AS date, count(*) AS orders,
       coalesce(sum(total_cents) / 100, 0) AS revenue
FROM orders_in_ranges
GROUP BY ALL
