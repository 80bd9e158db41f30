-- Distinct customers ordering per day (the exact value the estimate approximates).
SELECT order_date AS date_id, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM customer_orders
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY order_date
