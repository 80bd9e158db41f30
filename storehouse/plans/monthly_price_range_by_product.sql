-- Per product and month: lowest, highest and quantity-weighted mean price charged.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT l.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       min(l.unit_price) AS min_price, max(l.unit_price) AS max_price,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(CASE WHEN l.quantity > 0 THEN l.quantity * l.unit_price END) AS DOUBLE)
         / CAST(sum(CASE WHEN l.quantity > 0 THEN l.quantity END) AS DOUBLE) AS avg_price
FROM l JOIN customer_orders o ON l.order_id = o.id
WHERE l.product_id IS NOT NULL AND l.unit_price IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
