-- Keys of the daily product rollup that are NULL in a part or repeated.
WITH lines AS (SELECT DISTINCT * FROM order_items),
agg AS (
    SELECT o.order_date AS date_id, l.product_id
    FROM lines l LEFT JOIN customer_orders o ON l.order_id = o.id
    GROUP BY o.order_date, l.product_id
)
SELECT date_id, product_id, CAST(count(*) AS BIGINT) AS row_count
FROM agg GROUP BY date_id, product_id
HAVING count(*) > 1 OR date_id IS NULL OR product_id IS NULL
