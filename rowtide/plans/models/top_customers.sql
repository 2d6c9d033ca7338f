-- with: customer_ltv
SELECT row_number() OVER (ORDER BY lifetime_value_usd DESC, id)::INT AS position, *
FROM customer_ltv
QUALIFY position <= 10
