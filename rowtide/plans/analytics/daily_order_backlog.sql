-- with: order_changes
SELECT day, status, count(*) AS orders, coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM (
    SELECT DISTINCT ON (day, id) day, status, total_cents, _op
    FROM (
        SELECT range::DATE AS day FROM range(DATE '2025-01-01', DATE '2025-05-01', INTERVAL 1 DAY))
    JOIN order_changes ON _source_ts::DATE <= day
    ORDER BY recency)
WHERE _op <> 'd'
GROUP BY day, status
