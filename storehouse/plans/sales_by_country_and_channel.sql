-- Per day, customer country and channel: quantity and revenue.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_date AS date_id, c.country, o.sales_channel,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(31, 2)) AS revenue
FROM l LEFT JOIN customer_orders o ON l.order_id = o.id
LEFT JOIN customers c ON o.customer_id = c.id
GROUP BY o.order_date, c.country, o.sales_channel
