WITH RECURSIVE uses AS (
    SELECT DISTINCT id, nullif(translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS address
    FROM customers_raw
    WHERE id IS NOT NULL AND _op <> 'd'
),
reachable(id, other) AS (
    SELECT id, id FROM uses
    UNION
    SELECT r.id, b.id FROM reachable r JOIN uses a ON a.id = r.other JOIN uses b USING (address)
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
