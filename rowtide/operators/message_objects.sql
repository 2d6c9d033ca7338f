-- Subscribed messages; payload is null unless the value is a JSON object.
SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS payload,
       split_part(topic, '.', -1) AS table_name,
       topic[13:] IN ('customers', 'products', 'orders', 'order_items') AS is_mapped
FROM (SELECT *, try(decode(msg_value)) AS text FROM change_messages)
WHERE starts_with(topic, 'shop.public.')
