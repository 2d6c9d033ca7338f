SELECT *, 'r' AS _op, TIMESTAMP '2025-04-15' AS _event_ts, TIMESTAMP '2025-04-15' AS _source_ts,
       900000000000000 AS _source_lsn, false AS _deleted
FROM orders_dump
