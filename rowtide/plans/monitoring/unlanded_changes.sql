-- with: streamed_changes, all_raw_rows
SELECT topic, msg_partition, count(*) FILTER (found) AS landed,
       count(*) FILTER (NOT found) AS waiting,
       min(msg_offset) FILTER (NOT found) AS first_waiting_offset,
       min(msg_ts) FILTER (NOT found) AS oldest_waiting
FROM (
    SELECT *, EXISTS (
        FROM all_raw_rows r
        WHERE r.raw_table = c.table_name || '_raw' AND r.id = c.id AND r._source_lsn = c._source_lsn
    ) AS found
    FROM streamed_changes c)
GROUP BY ALL
