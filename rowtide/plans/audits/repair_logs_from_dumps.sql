-- with: dump_comparison
WITH findings AS (
    SELECT table_name, id,
           CASE WHEN in_log IS NULL THEN 'missing_in_log' WHEN in_dump IS NULL
                THEN 'missing_in_dump' ELSE 'different' END AS finding,
           list_filter(
               ['sku', 'name', 'email', 'city', 'category', 'customer_id', 'status', 'total_cents',
                'order_id', 'product_id', 'quantity', 'price_cents', 'created_at', 'updated_at'],
               lambda c, i: in_log IS NOT NULL AND in_dump IS NOT NULL
                            AND in_dump[i] IS DISTINCT FROM in_log[i]) AS differing_columns,
           if(in_dump IS NULL, 'd', 'r') AS _op
    FROM dump_comparison WHERE in_dump IS DISTINCT FROM in_log
), changes AS (
    SELECT table_name, id, is_correction, if(_op = 'd', 'gone', to_json((
               sku, name, email, city, category, customer_id, status, total_cents, order_id,
               product_id, quantity, price_cents, created_at, updated_at))::VARCHAR) AS state,
           row_number() OVER (
               PARTITION BY table_name, id
               ORDER BY _source_lsn DESC, _op = 'd' DESC, _event_ts DESC, sku DESC, name DESC,
                        email DESC, city DESC, category DESC, customer_id DESC, status DESC,
                        total_cents DESC, order_id DESC, product_id DESC, quantity DESC,
                        price_cents DESC, created_at DESC, updated_at DESC) AS recency
    FROM (
        SELECT raw_table[:-5] AS table_name, false AS is_correction, * FROM all_raw_rows
        UNION ALL BY NAME
        SELECT f.table_name, f.id, f._op, true AS is_correction, 900000000000000 AS _source_lsn,
               TIMESTAMP '2025-04-15' AS _event_ts,
               d.* EXCLUDE (table_name, id, _op, _source_lsn, _event_ts)
        FROM findings f LEFT JOIN all_dump_rows d ON (f.table_name, f.id) = (d.table_name, d.id))
    WHERE _op IS NOT NULL
), states AS (
    SELECT table_name, id, arg_min(state, recency) AS new,
           coalesce(arg_min(state, recency) FILTER (NOT is_correction), 'gone') AS old
    FROM changes GROUP BY ALL
)
SELECT findings.*, CASE WHEN old = new THEN 'none' WHEN old = 'gone' THEN 'insert'
                        WHEN new = 'gone' THEN 'delete' ELSE 'update' END AS effect
FROM findings JOIN states USING (table_name, id)
