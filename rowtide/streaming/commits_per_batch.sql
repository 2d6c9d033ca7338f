-- with: streamed_changes
-- The figures of the ingest's commit record that follow from the messages alone.
SELECT 1 + len(list_filter([TIMESTAMP '2025-05-02', TIMESTAMP '2025-05-04', TIMESTAMP '2025-05-06'],
                           lambda cut: cut <= msg_ts))::INT AS batch,
       table_name || '_raw' AS table_name, 'append' AS commit_kind, count(*) AS added_records,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY batch)::BIGINT AS total_records,
       count(*) OVER (ORDER BY batch) AS snapshot_count
FROM streamed_changes
GROUP BY batch, table_name
