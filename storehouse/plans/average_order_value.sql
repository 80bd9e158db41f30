-- Per month and channel: orders with lines, mean order revenue, mean lines per order.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_order AS (
    SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS revenue, count(*) AS lines
    FROM l GROUP BY order_id
)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.sales_channel,
       CAST(count(*) AS BIGINT) AS order_count,
       avg(CAST(p.revenue AS DOUBLE)) AS avg_order_value,
       avg(CAST(p.lines AS DOUBLE)) AS avg_lines
FROM customer_orders o JOIN per_order p ON p.order_id = o.id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
