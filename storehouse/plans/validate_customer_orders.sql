-- Orders failing a rule: no date, unknown customer, undeclared channel.
SELECT id, 'null_date' AS reason FROM customer_orders WHERE order_date IS NULL
UNION ALL
SELECT id, 'unknown_customer' FROM customer_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
UNION ALL
SELECT id, 'unknown_channel' FROM customer_orders
WHERE sales_channel IS NULL OR sales_channel NOT IN ('online', 'physical_store')
