-- with: message_objects, declared_members
-- One row per top-level member, with its typed value if it is declared and well-formed.
SELECT topic, msg_partition, msg_offset, msg_ts, table_name, is_mapped, member, type, kind,
       CASE WHEN kind = 'text' AND type = 'VARCHAR' THEN text END AS as_text,
       CASE WHEN kind = 'integer' AND type <> 'VARCHAR' OR kind = 'counter'
              OR kind = 'millis' AND number BETWEEN -62135596800000 AND 253402300799999
            THEN number END AS as_number,
       CASE WHEN kind = 'time' AND year(time) BETWEEN 1 AND 9999 THEN time END AS as_time
FROM (
    SELECT m.*, e.key AS member, e.type, e.value ->> '$' AS text,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT')
                  OR e.type = 'VARCHAR' AND regexp_full_match(text, '\d+')
                THEN try_cast(text AS BIGINT) END AS number,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']) AS iso,
           CASE WHEN e.type <> 'VARCHAR' THEN try(make_timestamp(number))
                WHEN iso['day'] >= '0001' THEN
                    try_cast(trim(iso['day'] || ' ' || iso['clock']) AS TIMESTAMP)
                    - to_minutes(coalesce(
                        try_cast(iso['sign'] || iso['hours'] AS INT) * 60
                            + try_cast(iso['sign'] || iso['minutes'] AS INT), 0))
           END AS time
    FROM message_objects m, json_each(m.payload) e)
LEFT JOIN declared_members USING (topic, member)
