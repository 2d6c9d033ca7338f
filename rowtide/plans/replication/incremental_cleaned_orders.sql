-- with: order_changes
WITH images AS (
    SELECT *, coalesce(_event_ts, _source_ts) AS arrival FROM order_changes WHERE _op <> 'd'
),
after_1 AS (SELECT *, 1 AS run_no FROM images WHERE arrival < '2025-02-01'),
after_2 AS (
    FROM after_1 UNION ALL SELECT *, 2 FROM images
    WHERE arrival < '2025-03-01' AND _source_lsn > (SELECT ifnull(max(_source_lsn), 0) FROM after_1)
),
after_3 AS (
    FROM after_2 UNION ALL SELECT *, 3 FROM images
    WHERE arrival < '2025-04-01' AND _source_lsn > (SELECT ifnull(max(_source_lsn), 0) FROM after_2)
),
after_4 AS (
    FROM after_3 UNION ALL SELECT *, 4 FROM images
    WHERE _source_lsn > (SELECT ifnull(max(_source_lsn), 0) FROM after_3)
)
SELECT DISTINCT ON (id) id, customer_id, status, total_cents / 100 AS total_usd, created_at,
       _source_lsn, _event_ts AS last_updated, run_no
FROM after_4
ORDER BY run_no DESC, recency
