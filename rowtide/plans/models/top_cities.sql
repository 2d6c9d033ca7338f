-- with: revenue_by_city
SELECT row_number() OVER (ORDER BY revenue_usd DESC, city)::INT AS position, *
FROM revenue_by_city
QUALIFY position <= 10
