-- with: dashboard_ranges, cleaned_order_rows
SELECT range_key, o.*,
       row_number() OVER (PARTITION BY range_key ORDER BY created_at DESC, id)::INT AS position
FROM dashboard_ranges JOIN cleaned_order_rows o ON created_at >= start
