-- with: product_changes
SELECT * FROM product_changes WHERE recency = 1 AND _op <> 'd'
