WITH entries AS (
    SELECT id, status, min(_source_ts) AS entered
    FROM orders_raw
    WHERE _op IN ('c', 'u')
    GROUP BY ALL
),
durations AS (
    SELECT date_trunc('week', a.entered)::DATE AS week, from_status, to_status,
           date_sub('millisecond', a.entered, b.entered) AS ms
    FROM (VALUES ('pending', 'processing'), ('processing', 'shipped'), ('shipped', 'delivered'),
                 ('pending', 'delivered')) AS steps(from_status, to_status)
    JOIN entries a ON a.status = from_status
    JOIN entries b ON b.status = to_status AND b.id = a.id AND b.entered >= a.entered
)
SELECT week, from_status, to_status, count(*) AS orders, avg(ms) AS avg_ms,
       list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(ms ORDER BY ms)[(count(*) * 90 + 99) // 100] AS p90_ms
FROM durations
GROUP BY ALL
