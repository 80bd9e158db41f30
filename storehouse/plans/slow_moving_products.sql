-- Products with stock on hand and no sale in the last 90 days of order history.
WITH l AS (SELECT DISTINCT * FROM order_items),
m AS (
    SELECT DISTINCT * FROM inventory_movements
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
), balance AS (
    SELECT product_id, sum(CASE WHEN movement_type = 'inbound' THEN quantity
                                WHEN movement_type = 'outbound' THEN -quantity ELSE 0 END) AS b
    FROM m GROUP BY product_id
), d AS (SELECT max(order_date) AS latest FROM customer_orders),
sales AS (
    SELECT l.product_id, max(o.order_date) AS last_sale_date,
           max(CASE WHEN o.order_date BETWEEN d.latest - 89 AND d.latest THEN 1 END) AS recent
    FROM l LEFT JOIN customer_orders o ON l.order_id = o.id, d
    GROUP BY l.product_id
)
SELECT p.id, CAST(b.b AS BIGINT) AS balance, s.last_sale_date
FROM products p JOIN balance b ON b.product_id = p.id
LEFT JOIN sales s ON s.product_id = p.id
WHERE b.b > 0 AND s.recent IS NULL
