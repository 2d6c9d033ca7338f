-- with: cleaned_order_rows, order_changes
SELECT o.created_at::DATE AS date, count(*) AS booked_orders,
       coalesce(sum(o.total_cents), 0)::BIGINT AS booked_cents,
       count(d.id) AS deleted_orders,
       coalesce(sum(o.total_cents) FILTER (d.id IS NOT NULL), 0)::BIGINT AS deleted_cents,
       deleted_cents / nullif(booked_cents, 0) AS deleted_share
FROM cleaned_order_rows o
LEFT JOIN order_changes d ON d.id = o.id AND d.recency = 1 AND d._op = 'd'
GROUP BY date
