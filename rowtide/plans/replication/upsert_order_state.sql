-- with: current_orders
SELECT id, o.customer_id, o.status, o.total_cents, o.created_at, o.updated_at, c._source_lsn,
       _op = 'd' AS is_deleted
FROM order_changes c LEFT JOIN current_orders o USING (id)
WHERE recency = 1
