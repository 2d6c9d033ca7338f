-- with: current_orders
WITH cells AS (
    SELECT cohort, date_diff('month', cohort, created_at)::INT AS months_since,
           count(DISTINCT customer_id) AS customers, count(*) AS orders,
           coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents
    FROM (
        SELECT *,
               date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort
        FROM current_orders
        WHERE customer_id IS NOT NULL AND created_at IS NOT NULL)
    GROUP BY ALL
)
SELECT *, customers / first(customers) OVER life AS retention,
       sum(revenue_cents) OVER life / first(customers) OVER life AS cents_per_customer
FROM cells
WINDOW life AS (PARTITION BY cohort ORDER BY months_since)
