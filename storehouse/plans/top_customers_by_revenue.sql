-- The hundred customers with the highest lifetime revenue.
WITH l AS (SELECT DISTINCT * FROM order_items),
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM l GROUP BY order_id),
per_customer AS (
    SELECT o.customer_id, CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(31, 2)) AS revenue,
           CAST(count(*) AS BIGINT) AS order_count
    FROM customer_orders o JOIN per_order p ON p.order_id = o.id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.customer_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
           customer_id, revenue, order_count
    FROM per_customer
)
SELECT * FROM ranked WHERE rank <= 100 ORDER BY rank
