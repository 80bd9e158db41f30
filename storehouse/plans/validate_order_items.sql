-- Lines (one per id) failing a rule: unknown order or product, no quantity or price.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT id, 'missing_order' AS reason FROM l
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.id = l.order_id)
UNION ALL
SELECT id, 'missing_product' FROM l
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id)
UNION ALL
SELECT id, 'null_quantity' FROM l WHERE quantity IS NULL
UNION ALL
SELECT id, 'null_price' FROM l WHERE unit_price IS NULL
