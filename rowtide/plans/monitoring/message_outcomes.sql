-- with: classified_messages
SELECT topic, msg_ts::DATE AS day, count(*) AS messages,
       count(*) FILTER (is_mapped AND is_well_formed) AS accepted,
       count(*) FILTER (is_mapped AND msg_value IS NULL) AS tombstones,
       count(*) FILTER (reason = 'unmapped_topic') AS unmapped_topic,
       count(*) FILTER (reason = 'bad_json') AS bad_json,
       count(*) FILTER (reason = 'bad_field') AS bad_field
FROM classified_messages
GROUP BY ALL
