-- Each channel's share of its month's revenue.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_channel AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.sales_channel,
           CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(31, 2)) AS revenue
    FROM l JOIN customer_orders o ON l.order_id = o.id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, sales_channel, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE)
       END AS share
FROM per_channel
