-- with: current_orders, current_items
WITH RECURSIVE lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / count(DISTINCT order_id) OVER () AS share
    FROM (
        SELECT DISTINCT order_id, product_id FROM current_items
        WHERE product_id IS NOT NULL AND order_id IN (SELECT id FROM current_orders))
),
subsets(order_id, product_ids, by_chance) AS (
    SELECT order_id, [product_id], share FROM lines
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id), by_chance * share
    FROM subsets JOIN lines USING (order_id)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4
)
SELECT product_ids, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM lines) / max(by_chance) AS lift
FROM subsets
WHERE len(product_ids) >= 2
GROUP BY product_ids
HAVING count(*) >= 5
