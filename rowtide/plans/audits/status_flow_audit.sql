-- with: order_history
SELECT id, _source_lsn, _source_ts, from_status, to_status,
       CASE WHEN steps IS NULL THEN 'unknown' WHEN steps < 0 THEN 'backward' ELSE 'skip' END AS kind
FROM (
    SELECT *, ['pending', 'processing', 'shipped', 'delivered'] AS flow,
           row_number() OVER life AS number, lag(status) OVER life AS from_status,
           status AS to_status,
           list_position(flow, to_status) - list_position(flow, from_status) AS steps
    FROM order_history
    WHERE _op <> 'd'
    WINDOW life AS (PARTITION BY id ORDER BY _source_lsn))
WHERE number > 1 AND from_status IS DISTINCT FROM to_status AND steps IS DISTINCT FROM 1
