-- Order lines (one per id) whose non-NULL order id names no order.
SELECT DISTINCT l.* FROM order_items l
WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.id = l.order_id)
