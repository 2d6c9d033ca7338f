-- with: live_kpis, kpi_deltas, live_by_status, live_revenue_by_day
SELECT k.* EXCLUDE (prev_revenue, prev_orders, prev_aov),
       revenue_delta_pct, orders_delta_pct, aov_delta_pct,
       (SELECT coalesce(list(struct_pack(status, orders, revenue) ORDER BY status), [])
        FROM live_by_status WHERE range_key = k.range_key) AS by_status,
       (SELECT coalesce(list(struct_pack(date, orders, revenue) ORDER BY date), [])
        FROM live_revenue_by_day WHERE range_key = k.range_key) AS revenue_by_day,
       (SELECT coalesce(list({
                   id: id, status: status, amount: total_cents / 100,
                   created_at: strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')
               } ORDER BY position), [])
        FROM orders_in_ranges WHERE range_key = k.range_key AND position <= 40) AS recent_orders
FROM live_kpis k JOIN kpi_deltas USING (range_key)
