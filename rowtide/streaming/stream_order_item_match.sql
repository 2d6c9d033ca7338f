-- with: streamed_changes
SELECT o.id, placed_at, total_cents, count(i.id) AS item_count,
       coalesce(sum(quantity * price_cents), 0)::BIGINT AS items_cents,
       item_count > 0 AND items_cents IS NOT DISTINCT FROM total_cents AS complete
FROM (
    SELECT DISTINCT id, _source_ts AS placed_at, total_cents
    FROM streamed_changes
    WHERE table_name = 'orders' AND _op = 'c' AND id IS NOT NULL) o
LEFT JOIN (
    SELECT DISTINCT id, order_id, _source_ts, quantity, price_cents
    FROM streamed_changes
    WHERE table_name = 'order_items' AND _op = 'c' AND id IS NOT NULL
) i ON order_id = o.id AND abs(date_sub('microsecond', placed_at, _source_ts)) <= 60000000
GROUP BY o.id, placed_at, total_cents
