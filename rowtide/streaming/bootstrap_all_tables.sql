-- with: streamed_changes, all_raw_rows, all_dump_rows
SELECT table_name, id, name, email, city, sku, category, customer_id, status, total_cents,
       order_id, product_id, quantity, price_cents, created_at, updated_at, _source_lsn,
       if(_source_lsn > 900000000000000, 'log', 'dump') AS origin,
       count(*) OVER (PARTITION BY table_name, id) AS raw_rows
FROM (
    SELECT * FROM all_dump_rows
    UNION ALL BY NAME
    SELECT * FROM streamed_changes WHERE _source_lsn > 900000000000000
    UNION ALL BY NAME
    SELECT raw_table[:-5] AS table_name, * FROM all_raw_rows WHERE _source_lsn > 900000000000000)
WHERE id IS NOT NULL
QUALIFY _op <> 'd' AND 1 = row_number() OVER (
    PARTITION BY table_name, id
    ORDER BY _op IS NULL, _source_lsn DESC, _op = 'd' DESC, _event_ts DESC, sku DESC, name DESC,
             email DESC, city DESC, category DESC, customer_id DESC, status DESC, total_cents DESC,
             order_id DESC, product_id DESC, quantity DESC, price_cents DESC, created_at DESC,
             updated_at DESC)
