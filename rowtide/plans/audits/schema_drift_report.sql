-- with: message_members
SELECT table_name, member,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       kind IS NOT NULL AS declared,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM message_members
WHERE is_mapped
GROUP BY ALL
