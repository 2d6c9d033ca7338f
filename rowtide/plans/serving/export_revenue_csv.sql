-- with: live_revenue_by_day
SELECT range_key, date, orders, revenue AS revenue_usd FROM live_revenue_by_day
