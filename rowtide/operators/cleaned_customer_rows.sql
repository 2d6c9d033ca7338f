-- Each customer's last whole image; null ids form one row.
SELECT * FROM customers_raw
WHERE _op <> 'd'
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY _source_lsn DESC, _event_ts DESC, name DESC, email DESC, city DESC, created_at DESC)
