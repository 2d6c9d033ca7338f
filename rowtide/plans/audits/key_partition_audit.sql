SELECT topic, msg_partition, count(*) AS messages, count(DISTINCT msg_key) AS keys,
       nullif(max(key_messages), 0) AS top_key_messages,
       count(DISTINCT msg_key) FILTER (key_partitions > 1) AS stray_keys
FROM (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_key, msg_partition) AS key_messages,
           count(DISTINCT msg_partition) OVER (PARTITION BY topic, msg_key) AS key_partitions
    FROM change_messages
    WHERE starts_with(topic, 'shop.public.'))
GROUP BY ALL
