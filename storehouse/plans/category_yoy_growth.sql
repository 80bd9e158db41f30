-- Monthly revenue per category against the same month a year earlier.
WITH l AS (SELECT DISTINCT * FROM order_items),
monthly AS (
    SELECT p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(31, 2)) AS revenue
    FROM l JOIN customer_orders o ON l.order_id = o.id
    LEFT JOIN products p ON l.product_id = p.id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.category, m.month, m.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END
           AS growth
FROM monthly m LEFT JOIN monthly p
  ON m.category IS NOT DISTINCT FROM p.category AND p.month = m.month - INTERVAL 12 MONTH
