-- with: order_changes
WITH states AS (
    SELECT *
    FROM (VALUES ('old', 600000000000000), ('new', 900000000000000)) AS sides(side, upto)
    JOIN order_changes ON _source_lsn <= upto
    QUALIFY recency = min(recency) OVER (PARTITION BY side, id) AND _op <> 'd'
)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
       o.status AS old_status, n.status AS new_status,
       o.total_cents AS old_total_cents, n.total_cents AS new_total_cents,
       o.created_at AS old_created_at, n.created_at AS new_created_at
FROM (FROM states WHERE side = 'old') o
FULL JOIN (FROM states WHERE side = 'new') n ON n.id = o.id
WHERE (o.id, o.customer_id, o.status, o.total_cents, o.created_at)
    IS DISTINCT FROM (n.id, n.customer_id, n.status, n.total_cents, n.created_at)
