-- Daily sales per sales channel, numbered by date then channel (NULLs last).
WITH lines AS (SELECT DISTINCT * FROM order_items),
agg AS (
    SELECT o.order_date AS date_id, o.sales_channel,
           CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
           CAST(sum(l.unit_price) AS DECIMAL(20, 2)) AS total_sales
    FROM lines l LEFT JOIN customer_orders o ON l.order_id = o.id
    GROUP BY o.order_date, o.sales_channel
)
SELECT CAST(row_number() OVER (ORDER BY date_id NULLS LAST, sales_channel NULLS LAST) AS BIGINT)
           AS id,
       date_id, sales_channel, total_quantity, total_sales
FROM agg
ORDER BY id
