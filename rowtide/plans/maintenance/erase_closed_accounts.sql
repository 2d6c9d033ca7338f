-- with: customer_changes
SELECT r.* REPLACE (
    if(closed.id IS NULL, r.name, NULL) AS name,
    if(closed.id IS NULL, r.email, NULL) AS email,
    if(closed.id IS NULL, r.city, NULL) AS city)
FROM customers_raw r
LEFT JOIN (SELECT id FROM customer_changes WHERE recency = 1 AND _op = 'd') closed
    ON closed.id = r.id
