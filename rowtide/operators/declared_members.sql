-- The members that each topic's table declares, and how each is read.
SELECT 'shop.public.' || table_name AS topic, member,
       CASE WHEN member IN ('created_at', 'updated_at') THEN 'time'
            WHEN member IN ('__ts_ms', '__source_ts_ms') THEN 'millis'
            WHEN member = '__source_lsn' THEN 'counter'
            WHEN regexp_matches(member, 'id$|_cents$|quantity') THEN 'integer'
            ELSE 'text' END AS kind
FROM (
    SELECT table_name,
           unnest(members || ['__op', '__ts_ms', '__source_ts_ms', '__source_lsn', '__deleted'])
               AS member
    FROM (VALUES
        ('customers', ['id', 'name', 'email', 'city', 'created_at']),
        ('products', ['id', 'sku', 'name', 'category', 'price_cents', 'created_at']),
        ('orders', ['id', 'customer_id', 'status', 'total_cents', 'created_at', 'updated_at']),
        ('order_items', ['id', 'order_id', 'product_id', 'quantity', 'price_cents']),
        ('refunds', ['id', 'order_id', 'amount_cents', 'reason', 'created_at'])
    ) AS declared(table_name, members))
