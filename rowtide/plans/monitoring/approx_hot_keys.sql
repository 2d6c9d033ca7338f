-- with: all_raw_rows
SELECT raw_table, id, sum(count(*)) OVER (PARTITION BY raw_table)::BIGINT AS table_rows,
       count(*) AS est_changes
FROM all_raw_rows
GROUP BY raw_table, id
QUALIFY id IS NOT NULL AND 100 * est_changes >= table_rows
