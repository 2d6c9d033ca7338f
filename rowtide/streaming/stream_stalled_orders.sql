-- with: streamed_changes
WITH changes AS (
    FROM streamed_changes WHERE table_name = 'orders' AND id IS NOT NULL AND _op IS NOT NULL
)
SELECT p.id, placed_at, placed_at + INTERVAL 24 HOUR AS deadline, min(m._source_ts) AS moved_at
FROM (
    SELECT id, min(_source_ts) AS placed_at FROM changes
    WHERE _op = 'c' AND status = 'pending'
    GROUP BY id) p
LEFT JOIN (FROM changes WHERE _op = 'd' OR status <> 'pending') m
    ON m.id = p.id AND m._source_ts >= placed_at
GROUP BY p.id, placed_at
HAVING deadline < (SELECT max(_source_ts) FROM changes)
   AND (moved_at IS NULL OR moved_at > deadline)
