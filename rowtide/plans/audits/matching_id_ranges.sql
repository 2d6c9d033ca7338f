-- with: dump_comparison
-- What the checksums of each id range should show, found row by row.
SELECT table_name, id // 50 - (id % 50 < 0)::BIGINT AS range_no, count(in_dump) AS dump_rows,
       count(in_log) AS replica_rows, bool_and(in_dump IS NOT DISTINCT FROM in_log) AS matches
FROM dump_comparison GROUP BY ALL
