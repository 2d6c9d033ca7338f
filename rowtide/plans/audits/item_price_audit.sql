-- with: current_items, product_changes
SELECT i.id AS item_id, product_id, sold_lsn, quantity, i.price_cents AS paid_cents,
       p.price_cents AS list_cents, quantity * (list_cents - paid_cents) AS discount_cents
FROM current_items i
JOIN (SELECT id, min(_source_lsn) AS sold_lsn FROM item_changes GROUP BY id) s ON s.id = i.id
JOIN product_changes p ON p.id = product_id AND p._source_lsn <= sold_lsn
QUALIFY p.recency = min(p.recency) OVER (PARTITION BY i.id)
    AND p._op <> 'd' AND paid_cents <> list_cents
