-- Daily sales per product: summed quantity and line prices per order date and product.
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_date AS date_id, l.product_id,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.unit_price) AS DECIMAL(20, 2)) AS total_sales
FROM lines l LEFT JOIN customer_orders o ON l.order_id = o.id
GROUP BY o.order_date, l.product_id
