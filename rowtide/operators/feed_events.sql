-- with: message_objects
-- The monitor's events; seq is their order of arrival.
SELECT topic, msg_partition, msg_offset, msg_ts, table_name, payload, source_ts_ms,
       CASE WHEN json_type(payload, '$.__op') = 'VARCHAR' THEN payload ->> '__op' END AS op,
       epoch_ms(date_trunc('millisecond', msg_ts)) AS received_ms,
       received_ms - source_ts_ms AS latency_ms,
       row_number() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS seq
FROM (
    SELECT *, payload ->> '__source_ts_ms' AS given,
           CASE WHEN (json_type(payload, '$.__source_ts_ms') = 'BIGINT'
                      OR regexp_full_match(given, '\d+'))
                 AND try_cast(given AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN given::BIGINT END AS source_ts_ms
    FROM message_objects
    WHERE payload IS NOT NULL)
WHERE given IS NULL OR source_ts_ms IS NOT NULL
