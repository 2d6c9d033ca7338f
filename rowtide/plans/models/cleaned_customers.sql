-- with: cleaned_customer_rows
SELECT id, name, email, city, created_at, _source_lsn, _event_ts AS last_updated
FROM cleaned_customer_rows
