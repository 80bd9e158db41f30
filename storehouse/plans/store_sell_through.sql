-- Units sold against units received per store and month.
WITH l AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT DISTINCT * FROM inventory_movements),
flows AS (
    SELECT s.store_id, date_trunc('month', o.order_date) AS month, l.quantity AS sold, 0 AS received
    FROM l JOIN customer_orders o ON o.id = l.order_id JOIN order_stores s ON s.id = l.order_id
    UNION ALL
    SELECT store_id, date_trunc('month', movement_date), 0, quantity FROM m WHERE movement_type = 'inbound'
)
SELECT store_id, CAST(month AS DATE) AS month, CAST(coalesce(sum(sold), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(received), 0) AS BIGINT) AS units_received,
       CAST(coalesce(sum(sold), 0) AS DOUBLE) / nullif(coalesce(sum(received), 0), 0) AS sell_through
FROM flows WHERE store_id IS NOT NULL AND month IS NOT NULL
GROUP BY store_id, month
