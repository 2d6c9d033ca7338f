-- with: order_changes
-- The last change of each order and log position.
SELECT DISTINCT ON (id, _source_lsn) *
FROM order_changes
WHERE _source_lsn IS NOT NULL
ORDER BY recency
