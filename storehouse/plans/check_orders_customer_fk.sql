-- Orders whose non-NULL customer id names no customer.
SELECT o.* FROM customer_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
