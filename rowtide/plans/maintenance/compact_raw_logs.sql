-- with: all_raw_rows
SELECT raw_table, _source_ts::DATE AS day, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, min(last_sent) AS first_event_ts
FROM (
    SELECT * EXCLUDE (_event_ts), count(*) AS copies, max(_event_ts) AS last_sent
    FROM all_raw_rows
    GROUP BY ALL)
GROUP BY ALL
