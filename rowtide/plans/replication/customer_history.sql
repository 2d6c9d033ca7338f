-- with: customer_changes
WITH history AS (
    SELECT DISTINCT ON (id, _source_lsn) *, if(_op = 'd', NULL, [name, email, city]) AS details
    FROM customer_changes
    WHERE _source_lsn IS NOT NULL
    ORDER BY recency
),
turns AS (
    FROM history
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY _source_lsn)
)
SELECT id, count(details) OVER life AS version, name, email, city,
       _source_lsn AS from_lsn, lead(_source_lsn) OVER life AS to_lsn,
       _source_ts AS valid_from, lead(_source_ts) OVER life AS valid_to,
       to_lsn IS NULL AS is_current
FROM turns
WINDOW life AS (PARTITION BY id ORDER BY _source_lsn)
QUALIFY _op <> 'd'
