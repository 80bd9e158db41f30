-- Order-grain sales fact with the integer calendar key yyyymmdd as date_id.
WITH lines AS (SELECT DISTINCT * FROM order_items),
totals AS (
    SELECT order_id,
           CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(unit_price) AS DECIMAL(20, 2)) AS total
    FROM lines GROUP BY order_id
)
SELECT o.id,
       CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER)
           AS date_id,
       o.customer_id, o.sales_channel, t.quantity, t.total
FROM customer_orders o LEFT JOIN totals t ON t.order_id = o.id
