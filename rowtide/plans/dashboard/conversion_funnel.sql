-- with: live_status_mix
WITH stages AS (
    SELECT range_key, unnest([1, 2, 3, 4]) AS stage,
           unnest(['pending', 'processing', 'shipped', 'delivered']) AS status
    FROM dashboard_ranges
),
shares AS (
    SELECT s.*, coalesce(sum(orders) FILTER (m.stage >= s.stage), 0)::BIGINT AS reached,
           coalesce((200 * reached + sum(orders)) // (2 * sum(orders)), 0)::INT AS pct
    FROM stages s LEFT JOIN live_status_mix m USING (range_key)
    GROUP BY s.range_key, s.stage, s.status
)
SELECT *, lag(pct) OVER (PARTITION BY range_key ORDER BY stage) - pct AS dropoff FROM shares
