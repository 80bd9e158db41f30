-- The ten products with the highest revenue in each month.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_product AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, l.product_id,
           CAST(sum(l.quantity * l.unit_price) AS DECIMAL(31, 2)) AS revenue
    FROM l JOIN customer_orders o ON l.order_id = o.id
    WHERE o.order_date IS NOT NULL AND l.product_id IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month
               ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
           product_id, revenue
    FROM per_product
)
SELECT * FROM ranked WHERE rank <= 10
