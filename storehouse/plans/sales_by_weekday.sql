-- Orders (with or without lines) and revenue by ISO weekday and channel.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM l GROUP BY order_id)
SELECT CAST(isodow(o.order_date) AS INTEGER) AS weekday, o.sales_channel,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(31, 2)) AS revenue
FROM customer_orders o LEFT JOIN per_order p ON p.order_id = o.id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
