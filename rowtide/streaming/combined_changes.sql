-- with: streamed_changes, all_raw_rows
-- Landed and streamed changes of all tables; recency is 1 for an id's last. The tie-breakers are
-- listed so that each table's own columns come in its order.
SELECT *, row_number() OVER (
    PARTITION BY table_name, id
    ORDER BY _source_lsn DESC, _op = 'd' DESC, _event_ts DESC, sku DESC, name DESC, email DESC,
             city DESC, category DESC, customer_id DESC, status DESC, total_cents DESC,
             order_id DESC, product_id DESC, quantity DESC, price_cents DESC, created_at DESC,
             updated_at DESC, _op DESC, _source_ts DESC) AS recency
FROM (
    SELECT * FROM streamed_changes
    UNION ALL BY NAME
    SELECT raw_table[:-5] AS table_name, * FROM all_raw_rows)
WHERE _op IS NOT NULL
