-- Each order's last whole image; null ids form one row.
SELECT * FROM orders_raw
WHERE _op <> 'd'
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY _source_lsn DESC, _event_ts DESC, customer_id DESC, status DESC, total_cents DESC,
             created_at DESC, updated_at DESC)
