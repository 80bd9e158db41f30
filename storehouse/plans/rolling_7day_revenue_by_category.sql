-- Per category and day with lines: revenue over that day and the six days before.
WITH l AS (SELECT DISTINCT * FROM order_items),
daily AS (
    SELECT p.category, o.order_date AS date_id,
           coalesce(sum(l.quantity * l.unit_price), 0) AS revenue
    FROM l JOIN customer_orders o ON l.order_id = o.id
    LEFT JOIN products p ON l.product_id = p.id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT category, date_id,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY date_id
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS revenue_7d
FROM daily
