-- Stock per product and store at every month end from the pair's first movement on.
WITH m AS (
    SELECT DISTINCT * FROM inventory_movements
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
), monthly AS (
    SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month, product_id, store_id,
           coalesce(sum(CASE WHEN movement_type = 'inbound' THEN quantity
                             WHEN movement_type = 'outbound' THEN -quantity END), 0) AS net
    FROM m GROUP BY 1, 2, 3
), last_month AS (SELECT max(month) AS last FROM monthly),
spans AS (SELECT product_id, store_id, min(month) AS first FROM monthly GROUP BY 1, 2),
grid AS (
    SELECT product_id, store_id,
           CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans, last_month
)
SELECT g.month, g.product_id, g.store_id,
       CAST(sum(coalesce(mo.net, 0)) OVER (PARTITION BY g.product_id, g.store_id ORDER BY g.month
            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stock
FROM grid g LEFT JOIN monthly mo USING (product_id, store_id, month)
