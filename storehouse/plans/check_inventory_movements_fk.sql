-- One row per movement and reference (product, store) that names nothing.
WITH m AS (SELECT DISTINCT * FROM inventory_movements)
SELECT id, 'product_id' AS failed_column, product_id AS value FROM m
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT id, 'store_id', store_id FROM m
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM stores)
