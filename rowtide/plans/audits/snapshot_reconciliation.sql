-- with: order_changes
SELECT coalesce(d.id, l.id) AS id,
       CASE WHEN l.id IS NULL THEN 'missing_in_log' WHEN d.id IS NULL THEN 'missing_in_dump'
            ELSE 'different' END AS finding,
       CASE WHEN finding = 'different' THEN list_where(
           ['customer_id', 'status', 'total_cents', 'created_at', 'updated_at'],
           [d.customer_id IS DISTINCT FROM l.customer_id, d.status IS DISTINCT FROM l.status,
            d.total_cents IS DISTINCT FROM l.total_cents,
            d.created_at IS DISTINCT FROM l.created_at, d.updated_at IS DISTINCT FROM l.updated_at]
       ) ELSE [] END AS differing_columns,
       d.total_cents AS dump_cents, l.total_cents AS log_cents
FROM orders_dump d
FULL JOIN (
    SELECT * FROM order_changes
    WHERE _source_lsn <= 900000000000000
    QUALIFY recency = min(recency) OVER (PARTITION BY id) AND _op <> 'd'
) l ON l.id = d.id
WHERE finding <> 'different' OR len(differing_columns) > 0
