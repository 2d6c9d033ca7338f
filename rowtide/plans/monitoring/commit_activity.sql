-- with: raw_table_names
SELECT table_name, committed_at::DATE AS day, count(*) AS commits,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY day)::BIGINT AS commits_to_date,
       count(*) FILTER (commit_kind = 'append') AS appends,
       coalesce(sum(added.added_records), 0)::BIGINT AS added_records,
       coalesce(sum(added.added_files), 0)::BIGINT AS added_files,
       coalesce(sum(added.added_bytes), 0)::BIGINT AS added_bytes,
       sum(added.added_bytes) FILTER (added.added_files IS NOT NULL)
           / nullif(sum(added.added_files) FILTER (added.added_bytes IS NOT NULL), 0)
           AS bytes_per_file
FROM (SELECT *, CASE WHEN commit_kind = 'append' THEN summary END AS added FROM table_commits)
WHERE table_name IN (FROM raw_table_names)
GROUP BY table_name, day
