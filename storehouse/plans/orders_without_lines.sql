-- Orders that no order line refers to.
SELECT o.* FROM customer_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items l WHERE l.order_id = o.id)
