-- with: cleaned_order_rows, cleaned_customer_rows
SELECT id, customer_id, status, created_at
FROM cleaned_order_rows o ANTI JOIN cleaned_customer_rows c ON c.id = o.customer_id
WHERE customer_id IS NOT NULL
