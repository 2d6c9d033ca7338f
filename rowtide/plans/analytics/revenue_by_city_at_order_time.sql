-- with: current_orders, customer_changes
SELECT city, count(*) AS orders, coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents
FROM (
    SELECT DISTINCT ON (o.id) total_cents, if(_op = 'd', NULL, city) AS city
    FROM current_orders o
    LEFT JOIN customer_changes c ON c.id = customer_id AND _source_ts <= o.created_at
    ORDER BY recency)
GROUP BY city
