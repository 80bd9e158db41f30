-- Sales fact rows whose quantity, total or channel does not fit the target types.
WITH lines AS (SELECT DISTINCT * FROM order_items),
totals AS (
    SELECT order_id, sum(quantity) AS quantity, sum(unit_price) AS total
    FROM lines GROUP BY order_id
),
fact AS (
    SELECT o.id, o.sales_channel, t.quantity, t.total
    FROM customer_orders o LEFT JOIN totals t ON t.order_id = o.id
)
SELECT id, 'quantity' AS failed_column FROM fact
WHERE quantity IS NOT NULL AND (quantity < -2147483648 OR quantity > 2147483647)
UNION ALL
SELECT id, 'total' FROM fact WHERE total IS NOT NULL AND abs(total) >= 100000000
UNION ALL
SELECT id, 'sales_channel' FROM fact WHERE sales_channel IS NOT NULL AND length(sales_channel) > 20
