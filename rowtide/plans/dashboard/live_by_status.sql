-- with: orders_in_ranges
SELECT range_key, status, count(*) AS orders, coalesce(sum(total_cents) / 100, 0) AS revenue
FROM orders_in_ranges
GROUP BY ALL
