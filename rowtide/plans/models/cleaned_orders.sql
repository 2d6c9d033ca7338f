-- with: cleaned_order_rows
SELECT id, customer_id, status, total_cents / 100 AS total_usd, created_at, _source_lsn,
       _event_ts AS last_updated
FROM cleaned_order_rows
