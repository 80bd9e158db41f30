-- Summed quantity and summed line price per order id (copies of a line once).
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT order_id,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(unit_price) AS DECIMAL(20, 2)) AS total
FROM lines
GROUP BY order_id
ORDER BY order_id NULLS LAST
