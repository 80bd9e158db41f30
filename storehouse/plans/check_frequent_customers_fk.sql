-- Frequent-customers rollup rows whose customer_id (an order id) names no customer.
WITH lines AS (SELECT DISTINCT * FROM order_items),
agg AS (
    SELECT o.order_date AS date_id, o.id AS customer_id,
           CAST(sum(l.quantity) AS BIGINT) AS total_orders,
           CAST(sum(l.unit_price) AS DECIMAL(20, 2)) AS total_spent
    FROM lines l LEFT JOIN customer_orders o ON l.order_id = o.id
    GROUP BY o.order_date, o.id
)
SELECT * FROM agg a
WHERE a.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = a.customer_id)
