-- with: raw_table_names, all_raw_rows
WITH hourly AS (
    SELECT h.raw_table, hour_start, count(_event_ts) AS changes
    FROM (
        SELECT raw_table, unnest(range(
            TIMESTAMP '2025-01-02', TIMESTAMP '2025-04-30 12:00:00', INTERVAL 1 HOUR)) AS hour_start
        FROM raw_table_names) h
    LEFT JOIN all_raw_rows r
        ON r.raw_table = h.raw_table AND date_trunc('hour', _event_ts) = hour_start
    GROUP BY ALL
),
judged AS (
    SELECT *, median(changes::DOUBLE) OVER baseline AS expected,
           mad(changes::DOUBLE) OVER baseline AS spread
    FROM hourly
    WINDOW baseline AS (
        PARTITION BY raw_table, hour(hour_start) ORDER BY hour_start
        ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN abs(changes - expected) <= 5 * greatest(spread, 1) THEN 'normal'
               WHEN changes > expected THEN 'burst' ELSE 'drop' END AS finding
FROM judged
WHERE hour_start >= TIMESTAMP '2025-01-30'
