-- with: combined_changes
SELECT DISTINCT ON (table_name, id) * FROM combined_changes WHERE _op <> 'd' ORDER BY recency
