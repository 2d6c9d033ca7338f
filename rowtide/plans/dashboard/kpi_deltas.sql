-- with: live_kpis
-- Ratios are first cut to nine decimals, which takes the floating-point noise off exact halves.
SELECT range_key,
       round_even(round(1000 * revenue_usd / nullif(prev_revenue, 0) - 1000, 9), 0) / 10
           AS revenue_delta_pct,
       round_even(round(1000 * total_orders / nullif(prev_orders, 0) - 1000, 9), 0) / 10
           AS orders_delta_pct,
       round_even(round(1000 * avg_order_value / nullif(prev_aov, 0) - 1000, 9), 0) / 10
           AS aov_delta_pct,
       coalesce(floor(round(100 * delivered_revenue / nullif(revenue_usd, 0), 9) + 0.5), 0)::BIGINT
           AS realized_pct
FROM live_kpis
