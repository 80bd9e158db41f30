-- Daily category rollup numbered 1..n by date then category, NULLs last.
WITH lines AS (SELECT DISTINCT * FROM order_items),
agg AS (
    SELECT o.order_date AS date_id, p.category,
           CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
           CAST(sum(l.unit_price) AS DECIMAL(20, 2)) AS total_sales
    FROM lines l
    LEFT JOIN customer_orders o ON l.order_id = o.id
    LEFT JOIN products p ON l.product_id = p.id
    GROUP BY o.order_date, p.category
)
SELECT CAST(row_number() OVER (ORDER BY date_id NULLS LAST, category NULLS LAST) AS BIGINT) AS id,
       date_id, category, total_quantity, total_sales
FROM agg
ORDER BY id
