-- with: combined_changes
SELECT table_name, id, name, email, city, sku, category, customer_id, status, total_cents,
       order_id, product_id, quantity, price_cents, created_at, updated_at, _source_lsn
FROM combined_changes
WHERE recency = 1 AND id IS NOT NULL AND _op <> 'd'
