-- Revenue and distinct buyers by customer age band and gender.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT CASE WHEN c.age IS NULL OR c.age < 18 OR c.age > 100 THEN 'unknown'
            WHEN c.age < 20 THEN '18-19'
            WHEN c.age >= 100 THEN '100-100'
            ELSE CAST(c.age // 10 * 10 AS VARCHAR) || '-' || CAST(c.age // 10 * 10 + 9 AS VARCHAR)
       END AS age_band,
       c.gender,
       CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(31, 2)) AS revenue,
       CAST(count(DISTINCT c.id) AS BIGINT) AS buyers
FROM l JOIN customer_orders o ON l.order_id = o.id
JOIN customers c ON o.customer_id = c.id
GROUP BY 1, 2
