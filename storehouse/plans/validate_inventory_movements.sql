-- Movements (one per id) failing a rule: unknown product or store, no date, type or quantity.
WITH m AS (SELECT DISTINCT * FROM inventory_movements)
SELECT id, 'missing_product' AS reason FROM m
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = m.product_id)
UNION ALL
SELECT id, 'missing_store' FROM m
WHERE store_id IS NULL OR NOT EXISTS (SELECT 1 FROM stores s WHERE s.id = m.store_id)
UNION ALL
SELECT id, 'null_date' FROM m WHERE movement_date IS NULL
UNION ALL
SELECT id, 'unknown_type' FROM m
WHERE movement_type IS NULL OR movement_type NOT IN ('inbound', 'outbound')
UNION ALL
SELECT id, 'null_quantity' FROM m WHERE quantity IS NULL
