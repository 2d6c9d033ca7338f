-- Usable order line changes; recency is 1 for an id's last.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY _source_lsn DESC, _op = 'd' DESC, _event_ts DESC, order_id DESC, product_id DESC,
             quantity DESC, price_cents DESC) AS recency
FROM order_items_raw
WHERE id IS NOT NULL AND _op IS NOT NULL
