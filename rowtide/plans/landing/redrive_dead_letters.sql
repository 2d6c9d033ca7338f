-- with: classified_messages
SELECT msg_partition, msg_offset, numbers['id'] AS id, numbers['order_id'] AS order_id,
       numbers['amount_cents'] AS amount_cents, texts['reason'] AS reason,
       times['created_at'] AS created_at, _op, _event_ts, _source_ts, _source_lsn, _deleted
FROM classified_messages
WHERE topic = 'shop.public.refunds' AND is_well_formed
