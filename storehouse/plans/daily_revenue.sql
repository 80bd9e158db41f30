-- Per order date: quantity, summed line prices and revenue (quantity x price).
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_date AS date_id,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.unit_price) AS DECIMAL(20, 2)) AS total_sales,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(31, 2)) AS revenue
FROM l LEFT JOIN customer_orders o ON l.order_id = o.id
GROUP BY o.order_date
