-- with: item_changes
SELECT * FROM item_changes WHERE recency = 1 AND _op <> 'd'
