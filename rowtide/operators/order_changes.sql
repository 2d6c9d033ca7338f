-- Usable order changes; recency is 1 for an id's last. DuckDB sorts nulls last.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY _source_lsn DESC, _op = 'd' DESC, _event_ts DESC, customer_id DESC, status DESC,
             total_cents DESC, created_at DESC, updated_at DESC, _op DESC, _source_ts DESC,
             _deleted DESC) AS recency
FROM orders_raw
WHERE id IS NOT NULL AND _op IS NOT NULL
