-- with: order_changes
SELECT as_of, id, customer_id, status, total_cents, created_at, updated_at, _source_lsn
FROM (SELECT unnest(['2025-02-01', '2025-03-01', '2025-04-01'])::TIMESTAMP AS as_of)
JOIN order_changes ON _source_ts < as_of
QUALIFY recency = min(recency) OVER (PARTITION BY as_of, id) AND _op <> 'd'
