SELECT topic, lag(msg_ts) OVER (PARTITION BY topic ORDER BY msg_ts) AS silent_from,
       msg_ts AS silent_until, date_sub('millisecond', silent_from, silent_until) AS silent_ms,
       if(silent_until > silent_from + INTERVAL 6 HOUR, 'error', 'warn') AS status
FROM change_messages
WHERE starts_with(topic, 'shop.public.')
QUALIFY silent_until > silent_from + INTERVAL 1 HOUR
