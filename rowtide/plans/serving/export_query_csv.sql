-- with: cleaned_customer_rows
SELECT id, nullif(name, '') AS name, nullif(email, '') AS email, nullif(city, '') AS city,
       created_at
FROM cleaned_customer_rows
