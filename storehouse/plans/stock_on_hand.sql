-- Current stock per product and store, with the date of the last movement.
WITH m AS (SELECT DISTINCT * FROM inventory_movements)
SELECT product_id, store_id,
       CAST(coalesce(sum(CASE WHEN movement_type = 'inbound' THEN quantity
                              WHEN movement_type = 'outbound' THEN -quantity END), 0) AS BIGINT)
           AS balance,
       max(movement_date) AS last_movement_date
FROM m
WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY product_id, store_id
