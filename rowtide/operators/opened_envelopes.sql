-- The captured tables' envelopes; envelope and image are null unless the record is a change.
SELECT topic, msg_partition, msg_offset, msg_ts, kind,
       CASE WHEN kind = 'change' THEN body END AS envelope,
       CASE WHEN kind = 'change' THEN chosen END AS image,
       envelope ->> 'op' AS op,
       list_transform(
           [image -> 'id', envelope -> 'ts_ms', envelope -> '$.source.ts_ms',
            envelope -> '$.source.lsn', envelope -> '$.source.txId'],
           lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v::VARCHAR AS BIGINT) END
       ) AS integers,
       integers[1] AS id, integers[2] AS ts_ms, integers[3] AS source_ts_ms,
       integers[4] AS source_lsn, integers[5] AS tx_id
FROM (
    SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS body,
           CASE WHEN (body ->> 'op') = 'd' THEN body -> 'before' ELSE body -> 'after' END AS chosen,
           CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN json_type(body, '$.op') = 'VARCHAR' AND json_type(chosen) = 'OBJECT'
                THEN 'change' ELSE 'invalid' END AS kind
    FROM change_envelopes
    WHERE regexp_full_match(topic, 'shop\.public\.(customers|products|orders|order_items)'))
