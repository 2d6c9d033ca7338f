-- with: raw_table_names, all_raw_rows
SELECT raw_table, max(_source_ts) AS max_source_ts,
       date_sub('millisecond', max_source_ts, TIMESTAMP '2025-04-30 12:00:00') AS age_ms,
       CASE WHEN age_ms <= 3600000 THEN 'pass' WHEN age_ms <= 21600000 THEN 'warn' ELSE 'error' END
           AS status
FROM raw_table_names LEFT JOIN all_raw_rows USING (raw_table)
GROUP BY raw_table
