-- with: combined_changes
WITH history AS (
    SELECT DISTINCT ON (id, _source_lsn) *, if(_op = 'd', NULL, [price_cents]) AS listed
    FROM combined_changes
    WHERE table_name = 'products' AND id IS NOT NULL AND _source_lsn IS NOT NULL
    ORDER BY recency
),
turns AS (
    FROM history
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER (PARTITION BY id ORDER BY _source_lsn)
)
SELECT id, _source_lsn AS from_lsn,
       lead(_source_lsn) OVER (PARTITION BY id ORDER BY _source_lsn) AS to_lsn,
       price_cents, _source_ts AS valid_from
FROM turns
QUALIFY _op <> 'd'
