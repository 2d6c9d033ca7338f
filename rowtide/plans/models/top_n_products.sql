-- with: top_products
SELECT row_number() OVER (ORDER BY revenue_usd DESC, product_id)::INT AS position, *
FROM top_products
QUALIFY position <= 10
