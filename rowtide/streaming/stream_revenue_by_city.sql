-- with: stream_replica_upsert
SELECT c.city, count(*) AS orders, coalesce(sum(o.total_cents), 0)::BIGINT AS revenue_cents
FROM stream_replica_upsert o JOIN stream_replica_upsert c ON c.id = o.customer_id
WHERE o.table_name = 'orders' AND c.table_name = 'customers' AND c.city IS NOT NULL
GROUP BY ALL
