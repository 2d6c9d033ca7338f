-- Usable product changes; recency is 1 for an id's last.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY _source_lsn DESC, _op = 'd' DESC, _event_ts DESC, sku DESC, name DESC, category DESC,
             price_cents DESC, created_at DESC, _op DESC, _source_ts DESC) AS recency
FROM products_raw
WHERE id IS NOT NULL AND _op IS NOT NULL
