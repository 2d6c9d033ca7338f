-- with: all_raw_rows, all_dump_rows
-- Every table and id that the dump has, or the log at the dump's position, with both sides' values
-- as text. The columns are listed so that each table's own come in its order.
WITH sides AS (
    SELECT table_name, id, side, [
        sku, name, email, city, category, customer_id::VARCHAR, status, total_cents::VARCHAR,
        order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, price_cents::VARCHAR,
        created_at::VARCHAR, updated_at::VARCHAR] AS spelt
    FROM (
        SELECT 'dump' AS side, * FROM all_dump_rows
        UNION ALL BY NAME
        SELECT 'log' AS side, raw_table[:-5] AS table_name, * FROM all_raw_rows
        WHERE id IS NOT NULL AND _op IS NOT NULL AND _source_lsn <= 900000000000000
        QUALIFY _op <> 'd' AND 1 = row_number() OVER (
            PARTITION BY raw_table, id
            ORDER BY _source_lsn DESC, _op = 'd' DESC, _event_ts DESC, sku DESC, name DESC,
                     email DESC, city DESC, category DESC, customer_id DESC, status DESC,
                     total_cents DESC, order_id DESC, product_id DESC, quantity DESC,
                     price_cents DESC, created_at DESC, updated_at DESC))
)
SELECT table_name, id, any_value(spelt) FILTER (side = 'dump') AS in_dump,
       any_value(spelt) FILTER (side = 'log') AS in_log
FROM sides GROUP BY ALL
