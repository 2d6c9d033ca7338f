-- with: product_changes
SELECT product_id, name AS product_name, category, units_sold, revenue_usd
FROM (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold,
           sum(quantity::HUGEINT * price_cents) / 100 AS revenue_usd
    FROM (
        SELECT DISTINCT ON (id) * FROM order_items_raw
        WHERE _op <> 'd'
        ORDER BY _source_lsn DESC, _event_ts DESC, order_id DESC, product_id DESC, quantity DESC,
                 price_cents DESC)
    GROUP BY ALL)
JOIN (SELECT DISTINCT ON (id) * FROM product_changes WHERE _op <> 'd' ORDER BY recency)
    ON id = product_id
