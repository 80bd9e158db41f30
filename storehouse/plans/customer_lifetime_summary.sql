-- Per customer: first and last order date, number of orders, lifetime revenue.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM l GROUP BY order_id),
per_customer AS (
    SELECT o.customer_id, min(o.order_date) AS first_order_date,
           max(o.order_date) AS last_order_date, count(*) AS order_count,
           sum(p.revenue) AS revenue
    FROM customer_orders o LEFT JOIN per_order p ON p.order_id = o.id
    GROUP BY o.customer_id
)
SELECT c.id, pc.first_order_date, pc.last_order_date,
       CAST(coalesce(pc.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(pc.revenue, 0) AS DECIMAL(31, 2)) AS revenue
FROM customers c LEFT JOIN per_customer pc ON pc.customer_id = c.id
