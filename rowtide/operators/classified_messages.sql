-- with: message_objects, message_members
-- Subscribed messages with their decoded members and, if they are rejected, the reason.
SELECT m.*,
       CASE WHEN NOT is_mapped THEN 'unmapped_topic'
            WHEN msg_value IS NULL THEN NULL
            WHEN payload IS NULL THEN 'bad_json'
            WHEN unreadable THEN 'bad_field' END AS reason,
       payload IS NOT NULL AND unreadable IS NOT TRUE AS is_well_formed,
       texts, numbers, times,
       texts['__op'] AS _op,
       epoch_ms(numbers['__ts_ms']) AS _event_ts,
       coalesce(epoch_ms(numbers['__source_ts_ms']), _event_ts, msg_ts) AS _source_ts,
       numbers['__source_lsn'] AS _source_lsn,
       coalesce(_op = 'd' OR texts['__deleted'] = 'true', false) AS _deleted
FROM message_objects m
LEFT JOIN (
    SELECT topic, msg_partition, msg_offset,
           bool_or(type <> 'NULL' AND member <> '__deleted'
                   AND as_text IS NULL AND as_number IS NULL AND as_time IS NULL) AS unreadable,
           map_from_entries(list((member, as_text))) AS texts,
           map_from_entries(list((member, as_number))) AS numbers,
           map_from_entries(list((member, as_time))) AS times
    FROM message_members
    WHERE kind IS NOT NULL
    GROUP BY ALL
) USING (topic, msg_partition, msg_offset)
