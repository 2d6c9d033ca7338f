-- with: order_changes, item_changes, customer_changes, product_changes
WITH history AS (
    SELECT DISTINCT ON (raw_table, id, _source_lsn) *
    FROM (
        SELECT 'orders_raw' AS raw_table, id, _source_lsn, _op, recency FROM order_changes
        UNION ALL SELECT 'order_items_raw', id, _source_lsn, _op, recency FROM item_changes
        UNION ALL SELECT 'customers_raw', id, _source_lsn, _op, recency FROM customer_changes
        UNION ALL SELECT 'products_raw', id, _source_lsn, _op, recency FROM product_changes)
    WHERE _source_lsn IS NOT NULL
    ORDER BY recency
)
SELECT raw_table, id,
       CASE WHEN _op = 'c' AND lag(_op, 1, 'd') OVER life <> 'd' THEN 'delete'
            WHEN _op IN ('u', 'd') AND lag(_op, 1, 'd') OVER life = 'd' THEN 'insert'
       END AS missing,
       lag(_source_lsn) OVER life AS after_lsn, _source_lsn AS before_lsn
FROM history
WINDOW life AS (PARTITION BY raw_table, id ORDER BY _source_lsn)
QUALIFY missing IS NOT NULL
