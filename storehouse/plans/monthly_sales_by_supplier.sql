-- Per month and supplier of the products sold: quantity and revenue.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.supplier_id,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(31, 2)) AS revenue
FROM l LEFT JOIN customer_orders o ON l.order_id = o.id
LEFT JOIN products p ON l.product_id = p.id
GROUP BY 1, 2
