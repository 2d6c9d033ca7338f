-- with: all_raw_rows
SELECT raw_table, _source_ts::DATE AS day, count(*) AS row_count,
       count(change) - count(DISTINCT change) AS replays,
       count(*) FILTER (_event_ts > _source_ts + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (overtaken) AS overtaken_rows
FROM (
    SELECT *,
           CASE WHEN id IS NOT NULL AND _source_lsn IS NOT NULL THEN (id, _source_lsn, _op) END
               AS change,
           EXISTS (
               FROM all_raw_rows newer
               WHERE newer.raw_table = r.raw_table AND newer.id = r.id
                 AND newer._source_lsn > r._source_lsn AND newer._event_ts < r._event_ts
           ) AS overtaken
    FROM all_raw_rows r)
GROUP BY ALL
