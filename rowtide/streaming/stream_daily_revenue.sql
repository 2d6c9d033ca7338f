-- with: combined_changes
SELECT created_at::DATE AS date, status, count(*) AS orders,
       coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents
FROM (
    SELECT DISTINCT ON (id) * FROM combined_changes
    WHERE topic = 'shop.public.orders' AND id IS NOT NULL
    ORDER BY recency)
WHERE _op <> 'd'
GROUP BY ALL
