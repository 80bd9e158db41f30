-- Days on which a product's running stock in a store is below zero.
WITH m AS (SELECT DISTINCT * FROM inventory_movements),
daily AS (
    SELECT movement_date, product_id, store_id,
           coalesce(sum(CASE WHEN movement_type = 'inbound' THEN quantity END), 0)
           - coalesce(sum(CASE WHEN movement_type = 'outbound' THEN quantity END), 0) AS net
    FROM m
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY 1, 2, 3
), running AS (
    SELECT movement_date, product_id, store_id,
           sum(net) OVER (PARTITION BY product_id, store_id ORDER BY movement_date
                          ROWS UNBOUNDED PRECEDING) AS current_stock
    FROM daily
)
SELECT CAST(year(movement_date) * 10000 + month(movement_date) * 100 + day(movement_date)
            AS INTEGER) AS date_id,
       product_id, store_id, CAST(current_stock AS BIGINT) AS current_stock
FROM running WHERE current_stock < 0
