-- with: order_changes
SELECT id, customer_id, status, total_cents, created_at, updated_at, _source_lsn
FROM order_changes
WHERE recency = 1 AND _op <> 'd'
