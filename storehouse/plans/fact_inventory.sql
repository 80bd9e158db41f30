-- Daily stock fact per product and store: units in, out and the running balance.
WITH m AS (SELECT DISTINCT * FROM inventory_movements),
daily AS (
    SELECT movement_date, product_id, store_id,
           CAST(coalesce(sum(CASE WHEN movement_type = 'inbound' THEN quantity END), 0) AS BIGINT)
               AS stock_in,
           CAST(coalesce(sum(CASE WHEN movement_type = 'outbound' THEN quantity END), 0) AS BIGINT)
               AS stock_out
    FROM m
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT CAST(year(movement_date) * 10000 + month(movement_date) * 100 + day(movement_date)
            AS INTEGER) AS date_id,
       product_id, store_id,
       CAST(sum(stock_in - stock_out) OVER (PARTITION BY product_id, store_id
            ORDER BY movement_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS current_stock,
       stock_in, stock_out
FROM daily
