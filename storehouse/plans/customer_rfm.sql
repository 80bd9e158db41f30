-- Recency (days to 2026-01-01), frequency and monetary value per customer.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM l GROUP BY order_id)
SELECT o.customer_id,
       CAST(DATE '2026-01-01' - max(o.order_date) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(31, 2)) AS monetary
FROM customer_orders o JOIN per_order p ON p.order_id = o.id
WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY o.customer_id
