-- with: current_orders
SELECT created_at::DATE AS date,
       count(*) FILTER (is_old) AS old_orders,
       coalesce(sum(total_cents) FILTER (is_old), 0)::BIGINT AS old_cents,
       count(*) FILTER (NOT is_old) AS new_orders,
       coalesce(sum(total_cents) FILTER (NOT is_old), 0)::BIGINT AS new_cents,
       old_orders <> new_orders OR old_cents <> new_cents AS restated
FROM (
    SELECT true AS is_old, created_at, total_cents
    FROM order_changes
    WHERE coalesce(_event_ts, _source_ts) < '2025-04-23'
    QUALIFY recency = min(recency) OVER (PARTITION BY id) AND _op <> 'd'
    UNION ALL
    SELECT false, created_at, total_cents FROM current_orders)
GROUP BY date
