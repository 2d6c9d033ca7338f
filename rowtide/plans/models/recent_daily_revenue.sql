-- with: daily_revenue
SELECT row_number() OVER (ORDER BY date DESC)::INT AS position, *
FROM daily_revenue
QUALIFY position <= 30
