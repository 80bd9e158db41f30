-- Each order with lines: recorded total against the revenue and price sum of its lines.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_order AS (
    SELECT order_id,
           CAST(sum(quantity * unit_price) AS DECIMAL(31, 2)) AS line_revenue,
           CAST(sum(unit_price) AS DECIMAL(20, 2)) AS line_price_sum
    FROM l WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.id, o.total AS recorded_total, p.line_revenue, p.line_price_sum,
       CASE WHEN o.total IS NULL OR p.line_revenue IS NULL THEN 'missing'
            WHEN o.total = p.line_revenue THEN 'match' ELSE 'mismatch' END AS status
FROM customer_orders o JOIN per_order p ON p.order_id = o.id
