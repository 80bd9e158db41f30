-- Revenue per month as known at its close and now, and what later lines will probably add.
WITH l AS (SELECT DISTINCT * FROM order_items),
last AS (SELECT date_trunc('month', max(entered_on)) AS month FROM order_item_entries),
lines AS (
    SELECT date_trunc('month', o.order_date) AS month,
           greatest(datediff('month', o.order_date, e.entered_on), 0) AS age, l.quantity * l.unit_price AS revenue
    FROM l JOIN customer_orders o ON o.id = l.order_id JOIN order_item_entries e ON e.id = l.id
    WHERE o.order_date IS NOT NULL AND e.entered_on IS NOT NULL AND l.quantity * l.unit_price IS NOT NULL
),
months AS (
    SELECT DISTINCT month, datediff('month', month, (SELECT month FROM last)) AS oldest FROM lines
    WHERE month <= (SELECT month FROM last)
),
known AS (
    SELECT m.month, m.oldest, k.age,
           coalesce((SELECT sum(revenue) FROM lines WHERE lines.month = m.month AND lines.age <= k.age), 0) AS revenue
    FROM months m, range(0, 1200) AS k(age) WHERE k.age <= m.oldest
),
growth AS (
    SELECT a.age, coalesce(CAST(sum(b.revenue) AS DOUBLE) / nullif(CAST(sum(a.revenue) AS DOUBLE), 0), 1) AS factor
    FROM known a JOIN known b ON b.month = a.month AND b.age = a.age + 1 GROUP BY a.age
)
SELECT CAST(c.month AS DATE) AS month, CAST(c.revenue AS DECIMAL(31, 2)) AS revenue_at_close,
       CAST(n.revenue AS DECIMAL(31, 2)) AS revenue_now,
       CAST(n.revenue AS DOUBLE) * coalesce((SELECT product(factor) FROM growth WHERE growth.age >= c.oldest), 1)
           AS expected_revenue
FROM known c JOIN known n ON n.month = c.month AND n.age = n.oldest WHERE c.age = 0
