-- with: current_orders, current_items
SELECT o.id, total_cents, count(i.id) AS item_count,
       coalesce(sum(quantity * price_cents), 0)::BIGINT AS items_cents,
       total_cents - items_cents AS difference_cents
FROM current_orders o LEFT JOIN current_items i ON i.order_id = o.id
GROUP BY o.id, total_cents
HAVING total_cents IS DISTINCT FROM items_cents
