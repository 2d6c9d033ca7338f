-- with: classified_messages
SELECT topic, msg_partition, msg_offset, msg_key, msg_value, reason
FROM classified_messages
WHERE reason IS NOT NULL
