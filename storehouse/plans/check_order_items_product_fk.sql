-- Order lines (one per id) whose non-NULL product id names no product.
SELECT DISTINCT l.* FROM order_items l
WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id)
