-- Per day and customer: distinct matched orders with lines and their revenue.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_date AS date_id, o.customer_id,
       CAST(count(DISTINCT o.id) AS BIGINT) AS total_orders,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(31, 2)) AS revenue
FROM l LEFT JOIN customer_orders o ON l.order_id = o.id
GROUP BY o.order_date, o.customer_id
