-- Daily sales per customer country, numbered by date then country (NULLs last).
WITH lines AS (SELECT DISTINCT * FROM order_items),
agg AS (
    SELECT o.order_date AS date_id, c.country,
           CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
           CAST(sum(l.unit_price) AS DECIMAL(20, 2)) AS total_sales
    FROM lines l
    LEFT JOIN customer_orders o ON l.order_id = o.id
    LEFT JOIN customers c ON o.customer_id = c.id
    GROUP BY o.order_date, c.country
)
SELECT CAST(row_number() OVER (ORDER BY date_id NULLS LAST, country NULLS LAST) AS BIGINT) AS id,
       date_id, country, total_quantity, total_sales
FROM agg
ORDER BY id
