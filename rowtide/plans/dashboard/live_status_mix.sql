-- with: live_by_status
SELECT range_key, status,
       list_position(['pending', 'processing', 'shipped', 'delivered'], status) AS stage,
       orders, revenue
FROM live_by_status
WHERE stage IS NOT NULL
