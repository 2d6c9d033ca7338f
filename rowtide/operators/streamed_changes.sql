-- with: classified_messages
-- The raw rows of all four tables that the messages decode to.
SELECT table_name, topic, msg_partition, msg_offset, msg_ts,
       numbers['id'] AS id, texts['name'] AS name, texts['email'] AS email, texts['city'] AS city,
       texts['sku'] AS sku, texts['category'] AS category, numbers['customer_id'] AS customer_id,
       texts['status'] AS status, numbers['total_cents'] AS total_cents,
       numbers['order_id'] AS order_id, numbers['product_id'] AS product_id,
       numbers['quantity'] AS quantity, numbers['price_cents'] AS price_cents,
       times['created_at'] AS created_at, times['updated_at'] AS updated_at,
       _op, _event_ts, _source_ts, _source_lsn, _deleted
FROM classified_messages
WHERE is_mapped AND is_well_formed
