-- Order-grain sales fact: each order with the summed quantity and line prices of its lines.
WITH lines AS (SELECT DISTINCT * FROM order_items),
totals AS (
    SELECT order_id,
           CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(unit_price) AS DECIMAL(20, 2)) AS total
    FROM lines GROUP BY order_id
)
SELECT o.id, o.order_date AS date_id, o.customer_id, o.sales_channel, t.quantity, t.total
FROM customer_orders o LEFT JOIN totals t ON t.order_id = o.id
