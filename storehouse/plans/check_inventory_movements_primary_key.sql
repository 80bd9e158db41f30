-- Stock movement ids that are NULL or carried by more than one row.
SELECT id, CAST(count(*) AS BIGINT) AS row_count
FROM inventory_movements GROUP BY id HAVING count(*) > 1 OR id IS NULL
