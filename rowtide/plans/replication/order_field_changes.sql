-- with: order_history
SELECT id, _source_lsn, column_name, lag(new_value) OVER life AS old_value, new_value, _source_ts
FROM (
    SELECT *, unnest(['customer_id', 'status', 'total_cents', 'created_at']) AS column_name,
           unnest([customer_id::VARCHAR, status, total_cents::VARCHAR,
                   strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')]) AS new_value
    FROM order_history)
WINDOW life AS (PARTITION BY id, column_name ORDER BY _source_lsn)
QUALIFY _op <> 'd' AND lag(_op) OVER life <> 'd' AND old_value IS DISTINCT FROM new_value
