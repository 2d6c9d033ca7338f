-- with: customer_changes
SELECT * FROM customer_changes WHERE recency = 1 AND _op <> 'd'
