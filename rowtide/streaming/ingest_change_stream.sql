-- with: streamed_changes
SELECT table_name || '_raw' AS raw_table,
       * EXCLUDE (table_name, topic, msg_partition, msg_offset, msg_ts),
       _source_ts::DATE AS _source_ts_day
FROM streamed_changes
