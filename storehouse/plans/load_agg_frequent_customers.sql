-- Per order date and order (customer_id holds the order id): summed quantity and line prices.
WITH lines AS (SELECT DISTINCT * FROM order_items),
agg AS (
    SELECT o.order_date AS date_id, o.id AS customer_id,
           CAST(sum(l.quantity) AS BIGINT) AS total_orders,
           CAST(sum(l.unit_price) AS DECIMAL(20, 2)) AS total_spent
    FROM lines l LEFT JOIN customer_orders o ON l.order_id = o.id
    GROUP BY o.order_date, o.id
)
SELECT CAST(row_number() OVER (ORDER BY date_id NULLS LAST, customer_id NULLS LAST) AS BIGINT)
           AS id,
       date_id, customer_id, total_orders, total_spent
FROM agg
ORDER BY id
